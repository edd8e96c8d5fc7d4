"""DuckDB SQL equivalents of the road queries."""

from trilane.plans.duckdb_sql import format_berlin_time, json_object, km

DOCUMENTS = f"""
answers AS (
    SELECT *, CASE WHEN http_status = 200 THEN {json_object("payload")} END AS body
    FROM api_responses WHERE service IN ('roads', 'warning', 'roadworks')
),
road_documents AS (
    SELECT *, CASE WHEN json_type(json_extract(body, service)) = 'ARRAY'
        THEN json_extract(json_extract(body, service), '$[*]') END AS items
    FROM answers
)"""

EVENTS = f"""{DOCUMENTS},
elements AS (
    SELECT *, generate_subscripts(items, 1)::INT - 1 AS event_index, unnest(items) AS event
    FROM road_documents WHERE service <> 'roads'
),
fields AS (
    SELECT response_id, event_index, run_at, request_key AS highway_name,
        CASE service WHEN 'warning' THEN 'Warnung' ELSE 'Baustelle' END AS event_type,
        rtrim(event ->> 'identifier', ' ') AS warning_id, event ->> 'title' AS title,
        from_json(json_extract(event, 'description'), '["VARCHAR"]') AS lines,
        CASE WHEN len(lines) = list_count(lines)
            THEN coalesce(array_to_string(lines, chr(10)), '') END AS description,
        try_cast(event ->> '$.coordinate.lat' AS DOUBLE) AS latitude,
        try_cast(event ->> '$.coordinate.long' AS DOUBLE) AS longitude, event
    FROM elements
),
road_events AS (
    SELECT * EXCLUDE (lines),
        highway_name IS NOT NULL AND warning_id IS NOT NULL AND title IS NOT NULL
        AND description IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS accepted
    FROM fields
)"""

LISTED_HIGHWAYS = """
listed AS (
    SELECT response_id, run_at, unnest(items) ->> '$' AS highway_name
    FROM road_documents WHERE service = 'roads'
)"""

LOADED = f"""{EVENTS},
loaded_warnings AS (
    SELECT warning_id, highway_name, title, description, event_type, latitude, longitude
    FROM road_warnings LEFT JOIN highways USING (highway_id)
    UNION ALL
    SELECT warning_id, highway_name, title, description, event_type, latitude, longitude
    FROM road_events ANTI JOIN road_warnings USING (warning_id) WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY warning_id ORDER BY response_id, event_index) = 1
),
loaded_sightings AS (
    SELECT warning_id FROM road_sightings
    UNION ALL
    SELECT warning_id FROM (
        SELECT warning_id, run_at FROM road_events WHERE accepted
        EXCEPT SELECT warning_id, run_at FROM road_sightings JOIN road_runs USING (run_id)
    )
)"""

RUN_SEQUENCE = """
runs AS (
    SELECT *, row_number() OVER (ORDER BY run_at) AS run_no
    FROM road_runs SEMI JOIN road_sightings USING (run_id)
),
sighted AS (SELECT DISTINCT * FROM road_sightings JOIN runs USING (run_id))"""

ROAD_INGEST = f"""
WITH {LOADED}
SELECT *, (SELECT count(*) FROM loaded_sightings s WHERE s.warning_id = w.warning_id) AS n_sightings
FROM loaded_warnings w"""

ROAD_EVENT_PARSE = f"""
WITH {EVENTS} SELECT * EXCLUDE (event) FROM road_events WHERE highway_name IS NOT NULL"""

ROAD_LIST_CHECK = f"""
WITH {DOCUMENTS},
lists AS (
    SELECT *, list_distinct(list_transform(items, lambda item: item ->> '$')) AS names,
        CASE WHEN items IS NOT NULL THEN list_filter(
            ['A1', 'A2', 'A3', 'A4', 'A5', 'A6', 'A7', 'A8', 'A9'],
            lambda road: NOT list_contains(items, to_json(road))) END AS missing_roads
    FROM road_documents WHERE service = 'roads'
)
SELECT response_id, run_at,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN items IS NULL THEN 'bad_document'
        WHEN len(missing_roads) > 0 THEN 'missing_roads' ELSE 'ok' END AS verdict,
    len(names)::INT AS n_roads, missing_roads
FROM lists"""

ROAD_RUN_VALIDATION = f"""
WITH {EVENTS},
counted AS (
    SELECT run_at, count(*) AS n_responses, count(*) FILTER (items IS NULL) AS n_failed,
        (SELECT count(*) FROM road_events e WHERE e.run_at = d.run_at) AS n_events,
        (SELECT count(*) FROM road_events e WHERE e.run_at = d.run_at AND NOT accepted)
            AS n_rejected,
        (SELECT count(*) FROM (
            SELECT warning_id FROM road_events e WHERE e.run_at = d.run_at AND accepted
            GROUP BY warning_id HAVING count(*) > 1)) AS n_repeated_ids
    FROM road_documents d GROUP BY run_at
)
SELECT *, n_failed = 0 AND n_rejected = 0 AND n_repeated_ids = 0 AS loadable FROM counted"""

ROAD_EVENT_REVISIONS = rf"""
WITH {EVENTS},
compared AS (
    SELECT *, (title, description, latitude, longitude) AS content,
        lag((title, description, latitude, longitude))
            OVER (PARTITION BY warning_id ORDER BY response_id, event_index) AS earlier
    FROM road_events WHERE accepted
),
latest AS (
    SELECT *, count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM content)
        OVER (PARTITION BY warning_id) AS n_changes
    FROM compared QUALIFY row_number()
        OVER (PARTITION BY warning_id ORDER BY response_id DESC, event_index DESC) = 1
)
SELECT warning_id, n_changes, e.title, e.description, e.latitude, e.longitude,
    e.title <> w.title OR e.description <> replace(w.description, '\n', chr(10))
        OR e.latitude <> w.latitude OR e.longitude <> w.longitude AS stored_is_stale
FROM latest e LEFT JOIN road_warnings w USING (warning_id)"""

ROAD_DELAY_BY_HIGHWAY = f"""
WITH {EVENTS},
latest AS (
    SELECT *, CASE WHEN regexp_full_match(event ->> 'delayTimeValue', '[0-9]{{1,6}}')
        THEN (event ->> 'delayTimeValue')::INT END AS minutes
    FROM road_events WHERE highway_name IS NOT NULL AND warning_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, highway_name, warning_id
        ORDER BY response_id DESC, event_index DESC) = 1
)
SELECT run_at, highway_name, count(*) AS n_events,
    count(*) FILTER ((event ->> 'isBlocked') = 'true') AS n_blocked, count(minutes) AS n_delayed,
    coalesce(sum(minutes), 0)::BIGINT AS total_delay_minutes, max(minutes) AS max_delay_minutes
FROM latest GROUP BY ALL"""

ROAD_HEADLINE = f"""
SELECT run_at, count(*) FILTER (event_type = 'Baustelle') AS n_roadworks,
    count(*) FILTER (event_type = 'Warnung') AS n_warnings,
    avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude,
    {format_berlin_time("run_at", "%d.%m (%H:%M)")} AS updated_text
FROM (FROM road_runs ORDER BY run_at DESC LIMIT 1)
LEFT JOIN (SELECT DISTINCT * FROM road_sightings) USING (run_id)
LEFT JOIN road_warnings USING (warning_id)
GROUP BY run_at"""

ROAD_EVENT_EPISODES = f"""
WITH {RUN_SEQUENCE},
islands AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY warning_id ORDER BY run_no) AS island
    FROM sighted
),
episodes AS (
    SELECT warning_id, min(run_at) AS started_at, max(run_at) AS last_seen_at, count(*) AS n_runs,
        max(run_no) + 1 AS run_no
    FROM islands GROUP BY warning_id, island
)
SELECT warning_id,
    row_number() OVER (PARTITION BY warning_id ORDER BY started_at)::INT AS episode_no,
    started_at, last_seen_at, n_runs, run_at AS cleared_at
FROM episodes LEFT JOIN runs USING (run_no)"""

ROAD_RUN_CHANGES = f"""
WITH {RUN_SEQUENCE},
compared AS (
    FROM (SELECT warning_id, run_no, true AS is_active FROM sighted)
    FULL JOIN (SELECT warning_id, run_no + 1 AS run_no, true AS was_active FROM sighted)
        USING (warning_id, run_no)
)
SELECT run_at, event_type, count(is_active) AS n_active,
    count(*) FILTER (was_active IS NULL) AS n_appeared,
    count(*) FILTER (is_active IS NULL) AS n_cleared
FROM compared JOIN runs USING (run_no) LEFT JOIN road_warnings USING (warning_id) GROUP BY ALL"""

ROAD_HIGHWAY_DAILY_LOAD = """
WITH sighted AS (
    SELECT *, timezone('Europe/Berlin', run_at)::DATE AS local_day,
        count(*) OVER (PARTITION BY run_id, highway_name) AS n_in_run
    FROM road_sightings JOIN road_runs USING (run_id) JOIN road_warnings USING (warning_id)
    LEFT JOIN highways USING (highway_id)
)
SELECT local_day, highway_name, count(*) AS n_sightings,
    count(DISTINCT warning_id) FILTER (event_type = 'Warnung') AS n_warnings,
    count(DISTINCT warning_id) FILTER (event_type = 'Baustelle') AS n_roadworks,
    max(n_in_run) AS peak_active,
    rank() OVER (PARTITION BY local_day ORDER BY count(*) DESC)::INT AS day_rank
FROM sighted GROUP BY local_day, highway_name"""

ROAD_HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT a.warning_id AS one, b.warning_id AS other
    FROM road_warnings a JOIN road_warnings b
        ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE {km("a.", "b.")} <= 0.5
),
reachable AS (
    FROM links
    UNION SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT one AS warning_id, min(other) AS hotspot_id, count(*) AS hotspot_size
FROM reachable GROUP BY one"""

ROAD_CASCADE_DELETE = """
WITH gone_highways AS (FROM highways WHERE highway_name = 'A1'),
gone_runs AS (
    FROM road_runs
    WHERE epoch_us(run_at) < (SELECT epoch_us(max(run_at)) FROM road_runs) - 48 * 3600000000
),
gone_warnings AS (FROM road_warnings SEMI JOIN gone_highways USING (highway_id))
SELECT 'highways' AS table_name, highway_id, NULL::BIGINT AS run_id, NULL::VARCHAR AS warning_id
    FROM highways ANTI JOIN gone_highways USING (highway_id)
UNION ALL SELECT 'road_runs', NULL, run_id, NULL FROM road_runs ANTI JOIN gone_runs USING (run_id)
UNION ALL SELECT 'road_warnings', highway_id, NULL, warning_id
    FROM road_warnings ANTI JOIN gone_warnings USING (warning_id)
UNION ALL SELECT 'road_sightings', NULL, run_id, warning_id
    FROM road_sightings ANTI JOIN gone_runs USING (run_id)
    ANTI JOIN gone_warnings USING (warning_id)"""

ROAD_WARNINGS_AT_ROADWORKS = f"""
WITH listed AS (
    SELECT DISTINCT warning_id, highway_id, event_type, latitude, longitude, run_at
    FROM road_sightings JOIN road_runs USING (run_id) JOIN road_warnings USING (warning_id)
),
appeared AS (
    FROM listed WHERE event_type = 'Warnung'
    QUALIFY run_at = min(run_at) OVER (PARTITION BY warning_id)
),
near AS (
    SELECT w.*, r.warning_id AS site, {km("w.", "r.")} AS km
    FROM appeared w LEFT JOIN listed r ON r.event_type = 'Baustelle'
        AND r.highway_id = w.highway_id AND r.run_at = w.run_at AND {km("w.", "r.")} <= 2
)
SELECT warning_id, highway_id, run_at AS appeared_at, count(site) AS n_roadworks,
    first(site ORDER BY km, site) AS roadworks_id, min(km) AS distance_km
FROM near GROUP BY ALL"""
