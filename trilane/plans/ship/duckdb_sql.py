"""DuckDB SQL equivalents of the ship queries."""

from trilane.plans.duckdb_sql import ON_GLOBE, format_berlin_time, json_object, km, slot

NAME = "lower(trim(destination, ' '))"
HAS_KNOWN_DESTINATION = f"{NAME} NOT IN ('', 'unknown')"
TRIMMED_DESTINATION = (
    r"regexp_replace(destination, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"
)
IS_MOVING = "sog >= 0.5 AND sog < 102.3::DOUBLE"

MESSAGES = f"""
bodies AS (SELECT *, {json_object("payload")} AS body FROM (SELECT DISTINCT * FROM ship_messages)),
members AS (
    SELECT *, (body ->> '$.MetaData.MMSI')::BIGINT AS mmsi,
        body ->> 'MessageType' AS message_type, body ->> '$.MetaData.ShipName' AS ship_name,
        (body ->> '$.Message.PositionReport.Latitude')::DOUBLE AS latitude,
        (body ->> '$.Message.PositionReport.Longitude')::DOUBLE AS longitude,
        (body ->> '$.Message.PositionReport.Sog')::DOUBLE AS sog,
        (body ->> '$.Message.PositionReport.Cog')::DOUBLE AS cog,
        (body ->> '$.Message.PositionReport.NavigationalStatus')::INT AS navigational_status,
        coalesce(nullif(body ->> '$.MetaData.Destination', ''),
            nullif(body ->> '$.Message.ShipStaticData.Destination', ''),
            nullif(body ->> '$.Message.ShipStaticData.destination', ''), 'UNKNOWN') AS destination,
        try_cast(replace(coalesce(nullif(body ->> '$.MetaData.time_utc', ''),
            body ->> '$.MetaData.timestamp'), ' +0000 UTC', 'Z') AS TIMESTAMPTZ) AS sent_at
    FROM bodies
),
messages AS (
    SELECT *, coalesce(sent_at, received_at) AS reported_at,
        lower({TRIMMED_DESTINATION}) AS destination_name,
        CASE WHEN body IS NULL THEN 'broken' WHEN mmsi IS NULL THEN 'no_mmsi'
            WHEN len(json_keys(body, '$.Message.ShipStaticData')) > 0
                AND destination_name NOT IN ('', 'unknown') THEN 'correction'
            WHEN len(json_keys(body, '$.Message.PositionReport')) > 0 THEN 'position'
            ELSE 'ignored' END AS kind
    FROM members
),
corrections AS (FROM messages WHERE kind = 'correction'),
last_corrections AS (
    SELECT mmsi, message_id, destination FROM corrections
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY message_id DESC) = 1
)"""

MERGED_POSITIONS = f"""{MESSAGES},
writes AS (
    SELECT *, NULL::BIGINT AS message_id FROM ship_positions
    UNION ALL
    SELECT mmsi, ship_name, latitude, longitude, sog, cog, navigational_status, destination,
        reported_at, payload, received_at, message_id
    FROM messages WHERE kind = 'position'
),
last_writes AS (
    SELECT * REPLACE (first_value(created_at)
        OVER (PARTITION BY mmsi, reported_at ORDER BY message_id NULLS FIRST) AS created_at)
    FROM writes QUALIFY row_number()
        OVER (PARTITION BY mmsi, reported_at ORDER BY message_id DESC NULLS LAST) = 1
),
merged AS (
    SELECT w.* EXCLUDE (message_id) REPLACE (coalesce(c.destination, w.destination) AS destination)
    FROM last_writes w LEFT JOIN last_corrections c
        ON c.mmsi = w.mmsi AND (w.message_id IS NULL OR w.message_id < c.message_id)
)"""


def fetched_weather_cte(positions_table: str) -> str:
    """Build CTEs selecting the destinations whose geocoding and weather lookups both succeed."""
    return f"""
place_answers AS (
    FROM api_responses WHERE service = 'geocode'
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY response_id DESC) = 1
),
found_places AS (
    SELECT request_key, {json_object("payload")} AS body,
        (body ->> '$.results[0].latitude')::DOUBLE AS latitude,
        (body ->> '$.results[0].longitude')::DOUBLE AS longitude
    FROM place_answers WHERE http_status = 200
),
weather_answers AS (
    SELECT *, try_cast(split_part(request_key, ',', 1) AS DOUBLE) AS latitude,
        try_cast(split_part(request_key, ',', 2) AS DOUBLE) AS longitude
    FROM api_responses WHERE service = 'weather'
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY response_id DESC) = 1
),
fetched AS (
    SELECT destination, w.run_at AS updated_at
    FROM (SELECT DISTINCT destination FROM {positions_table})
    JOIN found_places p ON p.request_key = {TRIMMED_DESTINATION}
    JOIN weather_answers w USING (latitude, longitude)
    WHERE lower({TRIMMED_DESTINATION}) NOT IN ('', 'unknown')
      AND w.http_status = 200 AND {json_object("w.payload")} IS NOT NULL
)"""


def _latest_reports_cte(condition: str) -> str:
    return f"""
ships AS (
    SELECT * EXCLUDE (raw_payload, created_at), {NAME} AS destination_name
    FROM ship_positions WHERE {HAS_KNOWN_DESTINATION} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC) = 1
)"""


def newest_weather(condition: str = "true") -> str:
    """Build a CTE selecting the latest weather row matching ``condition`` per destination name."""
    return f"""
newest_weather AS (
    SELECT *, {NAME} AS destination_name, {json_object("weather")} AS body,
        (body ->> '$.current.temperature_2m')::DOUBLE AS temperature_2m,
        (body ->> '$.current.wind_speed_10m')::DOUBLE AS wind_speed_10m
    FROM destination_weather WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {NAME} ORDER BY updated_at DESC, destination) = 1
)"""


SHIPS = _latest_reports_cte("latitude IS NOT NULL AND longitude IS NOT NULL")

CANDIDATES = f"""{SHIPS},
candidates AS (
    SELECT s.* EXCLUDE (destination_name), w.destination AS weather_destination,
        w.latitude AS destination_latitude, w.longitude AS destination_longitude, w.weather,
        w.provider, w.updated_at AS weather_updated_at
    FROM ships s LEFT JOIN destination_weather w
        ON lower(trim(w.destination, ' ')) = s.destination_name
)"""

SHIP_INGEST = f"WITH {MERGED_POSITIONS} FROM merged"

SHIP_INGEST_WITH_WEATHER = f"""
WITH {MERGED_POSITIONS}, {fetched_weather_cte("merged")}
SELECT destination, n_positions, n_ships,
    CASE WHEN f.updated_at IS NOT NULL AND w.updated_at IS NULL THEN 'inserted'
        WHEN f.updated_at IS NOT NULL THEN 'replaced'
        WHEN w.updated_at IS NOT NULL THEN 'kept' ELSE 'none' END AS weather_state,
    coalesce(f.updated_at, w.updated_at) AS weather_updated_at
FROM (
    SELECT destination, count(*) AS n_positions, count(DISTINCT mmsi) AS n_ships
    FROM merged WHERE destination IS NOT NULL GROUP BY destination
)
LEFT JOIN fetched f USING (destination) LEFT JOIN destination_weather w USING (destination)"""

SHIP_MESSAGE_DISPATCH = f"""
WITH {MESSAGES}
SELECT message_id, kind, mmsi,
    CASE WHEN kind NOT IN ('broken', 'no_mmsi') THEN destination END AS destination,
    CASE WHEN kind = 'position' THEN reported_at END AS reported_at,
    CASE WHEN kind = 'position' THEN sent_at IS NULL END AS time_fallback
FROM messages"""

SHIP_RUN_COMMITS = f"""
WITH {MESSAGES},
in_runs AS (
    SELECT *, {slot("received_at", 1800)} AS run_start,
        NOT bool_or(kind = 'broken') OVER (PARTITION BY run_start) AS succeeded
    FROM messages
)
SELECT run_start, count(*) AS n_messages, succeeded,
    count(*) FILTER (succeeded AND kind = 'position') AS n_upserts,
    count(*) FILTER (succeeded AND kind = 'correction') AS n_corrections,
    (SELECT count(*) FROM (
        SELECT mmsi, reported_at FROM ship_positions
        UNION SELECT mmsi, reported_at FROM in_runs earlier
        WHERE earlier.succeeded AND earlier.kind = 'position' AND earlier.run_start <= r.run_start
    )) AS n_stored
FROM in_runs r GROUP BY run_start, succeeded"""

SHIP_DESTINATION_BACKFILL = f"""
WITH {MESSAGES}
SELECT mmsi, reported_at, p.destination AS old_destination, c.destination AS new_destination,
    message_id
FROM ship_positions p JOIN last_corrections c USING (mmsi)
WHERE p.destination IS DISTINCT FROM c.destination"""

SHIP_DESTINATION_HISTORY = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, destination_name IS DISTINCT FROM
        lag(destination_name) OVER (PARTITION BY mmsi ORDER BY message_id) AS opens
    FROM corrections
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY mmsi ORDER BY message_id)::BIGINT AS voyage_no
    FROM marked
),
voyages AS (
    SELECT mmsi, voyage_no, destination_name, arg_min(received_at, message_id) AS announced_at,
        count(*) AS n_announcements
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (n_announcements),
    lead(announced_at) OVER (PARTITION BY mmsi ORDER BY voyage_no) AS replaced_at, n_announcements
FROM voyages"""

SHIP_DESTINATION_AS_OF = f"""
WITH {MESSAGES}
SELECT p.message_id, p.mmsi, c.message_id AS correction_id,
    c.destination AS announced_destination, c.received_at AS announced_at
FROM messages p ASOF LEFT JOIN corrections c ON p.mmsi = c.mmsi AND p.message_id > c.message_id
WHERE p.kind = 'position'"""

SHIP_DASHBOARD_REFRESH = f"WITH {CANDIDATES} FROM candidates"

SHIP_CARDS = f"""
WITH {SHIPS}
SELECT mmsi, coalesce(nullif(ship_name, ''), 'Unbekannt') AS name_text, mmsi::VARCHAR AS mmsi_text,
    destination, {format_berlin_time("reported_at")} AS time_text,
    coalesce(printf('%.1f', sog) || ' kn', '-') AS speed_text,
    coalesce(printf('%.1f', cog) || '°', '-') AS course_text,
    coalesce(navigational_status::VARCHAR, '-') AS status_text
FROM ships"""

SHIP_MAP_POINTS = f"""
WITH {CANDIDATES}
SELECT mmsi, weather_destination, 'Schiff' AS point_label, latitude, longitude,
    [30, 144, 255] AS color, 25000 AS radius
FROM candidates
UNION ALL
SELECT mmsi, weather_destination, 'Ziel', destination_latitude, destination_longitude,
    [255, 140, 0], 30000
FROM candidates WHERE destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL"""

DESTINATION_WEATHER_CARDS = f"""
WITH cards AS (
    SELECT destination,
        coalesce(body ->> '$.current.temperature_2m', '-') || ' °C' AS temperature_text,
        coalesce(body ->> '$.current.apparent_temperature', '-') || ' °C' AS feels_like_text,
        coalesce(body ->> '$.current.wind_speed_10m', '-') || ' km/h' AS wind_text,
        coalesce(body ->> '$.current.precipitation', '-') || ' mm' AS precipitation_text,
        coalesce(body ->> '$.current.weather_code', '-') AS code_text,
        {format_berlin_time("updated_at")} AS updated_text, provider
    FROM (SELECT *, {json_object("weather")} AS body FROM destination_weather)
    WHERE len(json_keys(body, '$.current')) > 0
)
SELECT w.destination, cards.destination IS NOT NULL AS has_weather, cards.* EXCLUDE (destination)
FROM destination_weather w LEFT JOIN cards ON cards.destination = w.destination"""

DESTINATION_REFRESH_QUEUE = f"""
WITH spellings AS (
    SELECT destination, updated_at
    FROM (SELECT DISTINCT destination FROM ship_positions WHERE {HAS_KNOWN_DESTINATION})
    LEFT JOIN destination_weather USING (destination)
)
FROM (
    SELECT 'alphabetical' AS strategy, row_number() OVER (ORDER BY destination)::INT AS queue_rank,
        * FROM spellings
    UNION ALL
    SELECT 'stalest', row_number() OVER (ORDER BY updated_at NULLS FIRST, destination)::INT,
        * FROM spellings
)
WHERE queue_rank <= 50"""

DESTINATION_INBOUND_SUMMARY = f"""
WITH {SHIPS}, {newest_weather()}
SELECT destination_name, n_ships, n_moving, n_spellings, updated_at AS weather_updated_at,
    temperature_2m, wind_speed_10m
FROM (
    SELECT destination_name, count(*) AS n_ships, count(*) FILTER ({IS_MOVING}) AS n_moving,
        count(DISTINCT destination) AS n_spellings
    FROM ships GROUP BY destination_name
)
LEFT JOIN newest_weather USING (destination_name)"""

SHIP_ARRIVAL_ESTIMATES = f"""
WITH {_latest_reports_cte(ON_GLOBE)},
{newest_weather("latitude IS NOT NULL AND longitude IS NOT NULL")}
SELECT mmsi, reported_at, w.destination AS weather_destination, {km("s.", "w.")} AS distance_km,
    CASE WHEN {IS_MOVING} THEN distance_km / (1.852 * sog) END AS hours_to_go
FROM ships s JOIN newest_weather w USING (destination_name)"""

SHIP_STOPS = f"""
WITH marked AS (
    SELECT *, (lag(sog) OVER w < 0.5
        AND epoch_us(reported_at) - epoch_us(lag(reported_at) OVER w) <= 3600000000) IS NOT TRUE
        AS opens
    FROM ship_positions WHERE {ON_GLOBE} AND sog IS NOT NULL
    WINDOW w AS (PARTITION BY mmsi ORDER BY reported_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY mmsi ORDER BY reported_at) AS stop_no
    FROM marked WHERE sog < 0.5
)
SELECT mmsi, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS n_reports,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM numbered GROUP BY mmsi, stop_no
HAVING epoch_us(ended_at) - epoch_us(started_at) >= 1800000000"""

SHIP_DAILY_DISTANCE = f"""
WITH legs AS (
    SELECT *, lag(latitude) OVER w AS previous_latitude,
        lag(longitude) OVER w AS previous_longitude,
        (epoch_us(reported_at) - epoch_us(lag(reported_at) OVER w)) / 1e6 AS seconds
    FROM ship_positions WHERE {ON_GLOBE} WINDOW w AS (PARTITION BY mmsi ORDER BY reported_at)
)
SELECT mmsi, timezone('UTC', reported_at)::DATE AS report_day, count(*) AS n_reports,
    count(*) FILTER (seconds > 3600) AS n_silences,
    coalesce(sum({km("previous_", "")}) FILTER (seconds <= 3600), 0) AS distance_km,
    coalesce(sum(seconds) FILTER (seconds <= 3600), 0) AS tracked_seconds,
    max(sog) FILTER (sog < 102.3::DOUBLE) AS max_sog
FROM legs GROUP BY ALL"""

SHIP_CLOSE_ENCOUNTERS = f"""
WITH moving AS (FROM ship_positions WHERE {ON_GLOBE} AND {IS_MOVING})
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS n_contacts,
    min({km("a.", "b.")}) AS min_distance_km,
    min(least(a.reported_at, b.reported_at)) AS first_contact_at
FROM moving a JOIN moving b ON epoch_us(b.reported_at)
    BETWEEN epoch_us(a.reported_at) - 60000000 AND epoch_us(a.reported_at) + 60000000
WHERE a.mmsi < b.mmsi AND {km("a.", "b.")} <= 0.5
GROUP BY ALL"""

SHIP_MOORING_AREAS = f"""
WITH RECURSIVE still AS (
    SELECT mmsi, floor(longitude * 128)::INT AS cell_x, floor(latitude * 128)::INT AS cell_y
    FROM ship_positions WHERE {ON_GLOBE} AND sog < 0.5
),
dense AS (
    SELECT cell_x, cell_y, count(*) AS n_reports FROM still GROUP BY ALL HAVING n_reports >= 3
),
reachable AS (
    SELECT *, cell_x AS x, cell_y AS y FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.n_reports, d.cell_x, d.cell_y FROM reachable r JOIN dense d
        ON d.cell_x BETWEEN r.x - 1 AND r.x + 1 AND d.cell_y BETWEEN r.y - 1 AND r.y + 1
)
SELECT r.cell_x, r.cell_y, r.n_reports, min(x) AS area_x, first(y ORDER BY x, y) AS area_y,
    count(DISTINCT (x, y)) AS area_cells, count(DISTINCT mmsi) AS area_ships
FROM reachable r JOIN still s ON s.cell_x = r.x AND s.cell_y = r.y GROUP BY ALL"""

SHIP_PORT_CALLS = f"""
WITH stops AS ({SHIP_STOPS}), {newest_weather("latitude IS NOT NULL AND longitude IS NOT NULL")}
SELECT mmsi, destination_name AS port_name, started_at, ended_at, {km("s.", "w.")} AS distance_km
FROM stops s JOIN newest_weather w ON w.latitude BETWEEN s.latitude - 0.02 AND s.latitude + 0.02
WHERE distance_km <= 2
QUALIFY row_number() OVER (PARTITION BY mmsi, started_at ORDER BY distance_km, port_name) = 1"""
