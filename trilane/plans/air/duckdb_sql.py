"""DuckDB SQL equivalents of the air queries."""

from trilane.plans.duckdb_sql import IN_GERMAN_BOX, km, slot

BUCKET = slot("observed_at", 600)

POSITION_VALUES = """last_position, longitude, latitude, altitude, geoaltitude, onground,
    groundspeed, track, vertical_rate, squawk, spi, position_source"""

POSITIONS = """
located AS (
    SELECT * FROM air_states
    WHERE icao24 IS NOT NULL AND observed_at IS NOT NULL
      AND longitude IS NOT NULL AND latitude IS NOT NULL
),
positions AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY icao24, observed_at ORDER BY state_id) = 1
)"""


def _countries_cte(points_table: str) -> str:
    return f"""
polygon_rows AS (
    SELECT country_name, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings
    FROM country_borders
),
ring_rows AS (
    SELECT country_name, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS vertices
    FROM polygon_rows
),
edges AS (
    SELECT country_name, polygon, ring, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (SELECT *, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM ring_rows)
),
ring_tests AS (
    SELECT state_id, country_name, polygon, ring,
        bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
                AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
        count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
                AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS enclosed
    FROM {points_table} JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE longitude IS NOT NULL
    GROUP BY ALL
),
countries AS (
    SELECT DISTINCT state_id, country_name FROM ring_tests
    GROUP BY state_id, country_name, polygon
    HAVING bool_or(ring = 1 AND enclosed) AND NOT bool_or(on_ring OR (ring > 1 AND enclosed))
),
german AS (SELECT state_id FROM countries WHERE country_name = 'Germany')"""


COUNTRIES = _countries_cte("air_states")

ROUTES = """
routes AS (
    SELECT s.fetched_at, s.icao24, coalesce(f.last_seen, f.first_seen) AS flight_time,
        f.est_departure_airport AS departure_airport, f.est_arrival_airport AS arrival_airport
    FROM (SELECT DISTINCT fetched_at, icao24 FROM air_states WHERE icao24 IS NOT NULL) s
    LEFT JOIN flight_history f ON f.icao24 = s.icao24
        AND epoch(s.fetched_at) - coalesce(f.last_seen, f.first_seen) BETWEEN 0 AND 10800
        AND (f.est_departure_airport <> '' OR f.est_arrival_airport <> '')
    QUALIFY row_number() OVER (PARTITION BY s.fetched_at, s.icao24 ORDER BY flight_time DESC,
        departure_airport DESC NULLS LAST, arrival_airport DESC NULLS LAST) = 1
)"""

STORED = f"""{COUNTRIES},
kept AS (
    SELECT * FROM air_states SEMI JOIN german USING (state_id)
    WHERE icao24 IS NOT NULL AND observed_at IS NOT NULL AND {IN_GERMAN_BOX}
),
positions AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY icao24, observed_at ORDER BY state_id) = 1
)"""


def _aircraft_cte(states_table: str) -> str:
    return f"""
aircraft AS (
    SELECT icao24, callsign, origin_country, fetched_at, substr(callsign, 1, 3) AS prefix,
        min(fetched_at) OVER (PARTITION BY icao24) AS first_seen
    FROM {states_table} WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY state_id DESC) = 1
)"""


AIRLINES = """
lookup AS (
    SELECT icao AS prefix, airline_name, iata AS airline_iata_code, callsign AS airline_callsign,
        country AS airline_country, active AS airline_active
    FROM airlines
    UNION ALL SELECT 'CHX', 'ADAC Luftrettung', NULL, NULL, 'Germany', NULL
)"""

BUCKET_COUNTS = f"""
busy AS (
    SELECT {BUCKET} AS bucket_start, count(DISTINCT icao24) AS n_aircraft
    FROM positions GROUP BY 1 HAVING n_aircraft > 100
)"""

LATEST_POSITIONS = f"""
newest AS (
    SELECT {BUCKET} AS bucket_start, * FROM positions
    WHERE {BUCKET} = (SELECT max({BUCKET}) FROM positions)
)"""

LEGS = f"""
linked AS (
    SELECT *, lag(state_id) OVER w AS previous_id, lag(observed_at) OVER w AS previous_at,
        lag(latitude) OVER w AS previous_latitude, lag(longitude) OVER w AS previous_longitude,
        lag(onground) OVER w AS previous_onground
    FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY observed_at)
),
legs AS (
    SELECT *, {km("previous_", "")} AS leg_km,
        (epoch_us(observed_at) - epoch_us(previous_at)) / 1e6 AS leg_seconds
    FROM linked
)"""

AIR_INGEST = f"""
WITH {STORED}
SELECT state_id AS position_id, icao24, observed_at, {POSITION_VALUES} FROM positions"""

AIR_AIRCRAFT_UPSERT = f"""
WITH {STORED}, {_aircraft_cte("kept")}, {ROUTES}
SELECT icao24, callsign, origin_country, departure_airport, arrival_airport, first_seen
FROM aircraft JOIN routes USING (icao24, fetched_at)"""

AIR_DASHBOARD_REFRESH = f"""
WITH {STORED}, {_aircraft_cte("kept")}, {AIRLINES}, {BUCKET_COUNTS}, {LATEST_POSITIONS}
SELECT 'aircraft' AS metric, count(*) AS n FROM aircraft
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'busy_buckets', count(*) FROM busy
UNION ALL SELECT 'prefixes', count(*) FROM (SELECT DISTINCT prefix FROM aircraft)
UNION ALL SELECT 'map_points', count(*)
    FROM newest JOIN aircraft USING (icao24) LEFT JOIN lookup USING (prefix)
UNION ALL SELECT 'countries', count(*)
    FROM (SELECT DISTINCT airline_country FROM aircraft LEFT JOIN lookup USING (prefix))"""

AIR_COUNT_SERIES = f"""
WITH {POSITIONS}, {BUCKET_COUNTS}
SELECT *, row_number() OVER (ORDER BY n_aircraft DESC, bucket_start) AS busy_rank FROM busy"""

AIR_COUNT_HEADLINE = f"""
WITH {POSITIONS}, {BUCKET_COUNTS}
SELECT *, strftime(timezone('UTC', bucket_start), '%d-%m-%Y %H:%M:%S') AS time_text
FROM (
    (SELECT 'peak' AS pick, * FROM busy ORDER BY n_aircraft DESC, bucket_start LIMIT 1)
    UNION ALL (SELECT 'latest', * FROM busy ORDER BY bucket_start DESC LIMIT 1)
)"""

AIR_COUNT_CHANGE = f"""
WITH {POSITIONS}, {BUCKET_COUNTS}
SELECT *,
    n_aircraft - lag(n_aircraft) OVER (ORDER BY n_aircraft DESC, bucket_start) AS change_by_rank,
    n_aircraft - lag(n_aircraft) OVER (ORDER BY bucket_start) AS change_by_time
FROM busy"""

AIR_LATEST_POSITIONS = f"""
WITH {POSITIONS}, {LATEST_POSITIONS}, {_aircraft_cte("air_states")}, {AIRLINES}
SELECT bucket_start, state_id, icao24, {POSITION_VALUES}, a.callsign, a.origin_country,
    a.first_seen, coalesce(altitude, 0) AS altitude_filled, a.prefix, lookup.* EXCLUDE (prefix)
FROM newest JOIN aircraft a USING (icao24) LEFT JOIN lookup ON lookup.prefix = a.prefix"""

AIR_ALTITUDE_MAP_POINTS = f"""
WITH {POSITIONS}, {LATEST_POSITIONS},
filled AS (SELECT *, coalesce(altitude, 0) AS a FROM newest),
scaled AS (
    SELECT *, (a - min(a) OVER ()) / coalesce(nullif(max(a) OVER () - min(a) OVER (), 0), 1) AS s
    FROM filled
)
SELECT icao24, observed_at, longitude, latitude, altitude,
    255 * s AS r, 50::DOUBLE AS g, 255 * (1 - s) AS b, [r, g, b] AS color
FROM scaled"""

AIRLINE_TOP_SHARES = f"""
WITH {_aircraft_cte("air_states")}, {AIRLINES},
ranked AS (
    SELECT row_number() OVER (ORDER BY n_aircraft DESC, prefix, airline_name, airline_iata_code,
        airline_callsign, airline_country, airline_active)::INT AS share_rank, *
    FROM (SELECT prefix, count(*) AS n_aircraft FROM aircraft GROUP BY prefix)
    LEFT JOIN lookup USING (prefix)
),
shares AS (
    SELECT * REPLACE (coalesce(airline_name, 'Unknown') AS airline_name,
                      coalesce(airline_country, 'Unknown') AS airline_country)
    FROM ranked WHERE share_rank <= 10
    UNION ALL
    SELECT 11, '-', coalesce(sum(n_aircraft), 0)::BIGINT, 'Others/unknown', 'Others/unknown',
        'Others/unknown', 'Others/unknown', 'Others/unknown'
    FROM ranked WHERE share_rank > 10
)
SELECT *, airline_name || ' (' || prefix || ')' AS airline_label FROM shares"""

AIRLINE_COUNTRY_SHARES = f"""
WITH {_aircraft_cte("air_states")}, {AIRLINES}
SELECT airline_country, count(*) AS n_aircraft
FROM aircraft LEFT JOIN lookup USING (prefix) GROUP BY airline_country"""

AIR_RUN_VALIDATION = f"""
WITH {STORED},
judged AS (
    SELECT fetched_at, CASE
        WHEN icao24 IS NULL OR observed_at IS NULL THEN 'no_key'
        WHEN longitude IS NULL OR latitude IS NULL THEN 'no_position'
        WHEN NOT ({IN_GERMAN_BOX}) THEN 'outside_box'
        WHEN state_id NOT IN (SELECT state_id FROM german) THEN 'outside_country'
        WHEN state_id NOT IN (SELECT state_id FROM positions) THEN 'repeated'
        ELSE 'stored' END AS verdict
    FROM air_states
)
SELECT fetched_at, count(*) AS n_rows,
    count(*) FILTER (verdict = 'no_key') AS n_no_key,
    count(*) FILTER (verdict = 'no_position') AS n_no_position,
    count(*) FILTER (verdict = 'outside_box') AS n_outside_box,
    count(*) FILTER (verdict = 'outside_country') AS n_outside_country,
    count(*) FILTER (verdict = 'repeated') AS n_repeated,
    count(*) FILTER (verdict = 'stored') AS n_stored
FROM judged GROUP BY fetched_at"""

AIR_COUNTRY_ASSIGNMENT = f"""
WITH {COUNTRIES}
SELECT state_id, icao24, country_name FROM air_states LEFT JOIN countries USING (state_id)
WHERE longitude IS NOT NULL AND latitude IS NOT NULL"""

AIR_ROUTE_LOOKUP = f"WITH {ROUTES} SELECT * FROM routes"

AIR_FLIGHT_SEGMENTS = f"""
WITH {POSITIONS}, {LEGS},
airborne AS (
    SELECT *, previous_at IS NULL OR previous_onground IS TRUE OR leg_seconds > 1800 AS opens
    FROM legs WHERE onground IS NOT TRUE
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY icao24 ORDER BY observed_at) AS segment
    FROM airborne
)
SELECT icao24, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS n_positions,
    first(callsign ORDER BY observed_at) FILTER (callsign IS NOT NULL) AS callsign,
    max(altitude) AS max_altitude, coalesce(sum(leg_km) FILTER (NOT opens), 0) AS distance_km
FROM numbered GROUP BY icao24, segment"""

AIR_POSITION_JUMPS = f"""
WITH {POSITIONS}, {LEGS}
SELECT icao24, observed_at, previous_at, leg_km AS distance_km,
    leg_km / (leg_seconds / 3600) AS speed_kmh
FROM legs WHERE speed_kmh > 1500"""

AIR_BORDER_CROSSINGS = f"""
WITH {POSITIONS}, {LEGS}, {COUNTRIES},
sides AS (
    SELECT *, state_id IN (FROM german) AS inside, previous_id IN (FROM german) AS was_inside
    FROM legs WHERE leg_seconds <= 1800
)
SELECT icao24, observed_at, previous_at, CASE WHEN inside THEN 'entry' ELSE 'exit' END AS crossing,
    longitude, latitude
FROM sides WHERE inside <> was_inside"""

AIR_COUNTRY_TRAFFIC = f"""
WITH {POSITIONS}, {LEGS},
airborne AS (FROM legs WHERE onground IS NOT TRUE),
flown AS (
    SELECT *, floor(leg_km / 10)::INT + 1 AS n_steps,
        fmod(previous_longitude - longitude + 180, 360) - 180 AS east
    FROM airborne
    WHERE previous_onground IS NOT TRUE AND leg_seconds <= 1800
      AND leg_km / (leg_seconds / 3600) <= 1500
),
steps AS (
    SELECT [state_id, 0] AS state_id, icao24, observed_at, longitude, latitude,
        0 AS km, 0 AS seconds
    FROM airborne
    UNION ALL SELECT [state_id, step], icao24, observed_at,
        fmod(longitude + (step - 0.5::DOUBLE) / n_steps * east + 180, 360) - 180,
        latitude + (step - 0.5::DOUBLE) / n_steps * (previous_latitude - latitude),
        leg_km / n_steps, leg_seconds / n_steps
    FROM (SELECT *, unnest(generate_series(1, n_steps)) AS step FROM flown)
), {_countries_cte("steps")}
SELECT country_name, timezone('UTC', observed_at)::DATE AS observed_day,
    count(DISTINCT icao24) AS n_aircraft, count(*) FILTER (state_id[2] = 0) AS n_positions,
    sum(km) AS distance_km, sum(seconds) / 3600 AS flight_hours
FROM steps LEFT JOIN countries USING (state_id) GROUP BY ALL"""

AIR_LOGBOOK_REFRESH = f"""
WITH {STORED}, {LEGS}, {ROUTES}, {_aircraft_cte("kept")},
judged AS (
    SELECT *, onground IS NOT TRUE AS airborne,
        previous_at IS NULL OR previous_onground IS TRUE OR leg_seconds > 1800 AS opens
    FROM legs
),
totals AS (
    SELECT icao24, count(*) AS n_positions, max(observed_at) AS last_observed_at,
        count(*) FILTER (airborne AND opens) AS n_flights,
        coalesce(sum(leg_seconds) FILTER (airborne AND NOT opens), 0) AS airborne_seconds,
        coalesce(sum(leg_km) FILTER (airborne AND NOT opens), 0) AS distance_km
    FROM judged GROUP BY icao24
)
SELECT icao24, callsign, origin_country, departure_airport, arrival_airport, first_seen,
    totals.* EXCLUDE (icao24)
FROM aircraft JOIN routes USING (icao24, fetched_at) JOIN totals USING (icao24)"""

AIRPORT_LOCATIONS = f"""
WITH {POSITIONS},
visits AS (
    SELECT icao24, est_departure_airport AS airport, first_seen AS second FROM flight_history
    UNION ALL SELECT icao24, est_arrival_airport, last_seen FROM flight_history
),
standing AS (
    SELECT DISTINCT airport, icao24, observed_at, longitude, latitude
    FROM positions JOIN visits USING (icao24)
    WHERE onground AND airport <> '' AND abs(epoch_us(observed_at) - second * 1e6) <= 600e6
)
SELECT airport, count(*) AS n_positions, count(DISTINCT icao24) AS n_aircraft,
    median(longitude) AS longitude, median(latitude) AS latitude
FROM standing GROUP BY airport"""

AIR_TRAJECTORIES = f"""
WITH {POSITIONS}, {ROUTES}, {_aircraft_cte("air_states")},
numbered AS (
    SELECT icao24, observed_at, {POSITION_VALUES},
        (row_number() OVER (PARTITION BY icao24 ORDER BY observed_at) - 1) // 1000 + 1 AS part_no
    FROM positions
),
parts AS (
    SELECT icao24, part_no, list(COLUMNS(* EXCLUDE (icao24, part_no)) ORDER BY observed_at)
    FROM numbered GROUP BY icao24, part_no
)
SELECT a.icao24, callsign, origin_country, departure_airport, arrival_airport, first_seen,
    parts.* EXCLUDE (icao24)
FROM aircraft a JOIN routes USING (icao24, fetched_at) JOIN parts ON parts.icao24 = a.icao24"""

AIR_ROUTE_FLOWS = """
SELECT timezone('UTC', to_timestamp(coalesce(last_seen, first_seen)))::DATE AS flight_day,
    est_departure_airport AS departure_airport, est_arrival_airport AS arrival_airport,
    count(*) AS n_flights, count(DISTINCT icao24) AS n_aircraft,
    median((last_seen - first_seen)::DOUBLE) FILTER (last_seen >= first_seen) AS median_seconds
FROM (SELECT DISTINCT * FROM flight_history)
WHERE est_departure_airport <> '' AND est_arrival_airport <> ''
  AND coalesce(last_seen, first_seen) IS NOT NULL
GROUP BY ALL"""

AIR_POSITIONS_TO_FLIGHTS = f"""
WITH {POSITIONS}
SELECT f.icao24, first_seen, last_seen, count(p.state_id) AS n_positions,
    min(observed_at) AS first_position_at, max(observed_at) AS last_position_at,
    max(altitude) AS max_altitude
FROM (SELECT DISTINCT icao24, first_seen, last_seen FROM flight_history) f
LEFT JOIN positions p ON p.icao24 = f.icao24 AND epoch(observed_at) BETWEEN first_seen AND last_seen
WHERE f.icao24 IS NOT NULL AND first_seen IS NOT NULL AND last_seen IS NOT NULL
GROUP BY ALL"""

AIR_NEAREST_TRAFFIC = f"""
WITH {POSITIONS},
flying AS (SELECT * FROM positions WHERE altitude IS NOT NULL AND onground IS NOT TRUE),
pairs AS (
    SELECT a.icao24, a.observed_at, b.icao24 AS other, {km("a.", "b.")} AS km
    FROM flying a JOIN flying b ON epoch_us(b.observed_at)
        BETWEEN epoch_us(a.observed_at) - 10000000 AND epoch_us(a.observed_at) + 10000000
    WHERE a.icao24 <> b.icao24 AND abs(a.altitude - b.altitude) < 1000
)
SELECT icao24, observed_at, count(DISTINCT other) AS n_nearby,
    first(other ORDER BY km, other) AS nearest_icao24, min(km) AS distance_km
FROM pairs WHERE km <= 5 GROUP BY ALL"""

AIRCRAFT_CALLSIGN_HISTORY = """
WITH marked AS (
    SELECT *, lag(state_id) OVER w IS NULL OR callsign IS DISTINCT FROM lag(callsign) OVER w
        OR origin_country IS DISTINCT FROM lag(origin_country) OVER w AS opens
    FROM air_states WHERE icao24 IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY state_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY icao24 ORDER BY state_id)::BIGINT AS version_no
    FROM marked
),
versions AS (
    SELECT icao24, version_no, callsign, origin_country,
        arg_min(fetched_at, state_id) AS valid_from, count(*) AS n_states
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (n_states),
    lead(valid_from) OVER (PARTITION BY icao24 ORDER BY version_no) AS valid_to, n_states
FROM versions"""

AIRPORT_CONNECTIONS = """
WITH RECURSIVE flights AS (
    SELECT est_departure_airport AS source, est_arrival_airport AS target
    FROM (SELECT DISTINCT * FROM flight_history)
    WHERE source <> '' AND target <> '' AND source <> target
),
busiest AS (SELECT source FROM flights GROUP BY source ORDER BY count(*) DESC, source LIMIT 1),
reached (airport, n_legs) USING KEY (airport) AS (
    SELECT source, 0 FROM busiest
    UNION ALL
    SELECT DISTINCT target, n_legs + 1 FROM reached JOIN flights ON source = airport
    WHERE target NOT IN (SELECT airport FROM recurring.reached)
)
SELECT airport, (FROM busiest) AS origin, n_legs
FROM (SELECT source AS airport FROM flights UNION SELECT target FROM flights)
LEFT JOIN reached USING (airport)"""
