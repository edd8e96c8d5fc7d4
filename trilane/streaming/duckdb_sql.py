"""DuckDB SQL batch queries that reproduce the output tables of the streaming jobs."""

from trilane.plans.air import duckdb_sql as air
from trilane.plans.duckdb_sql import IN_GERMAN_BOX
from trilane.plans.road import duckdb_sql as road
from trilane.plans.ship import duckdb_sql as ship

AIR_POSITIONS_STREAM = f"""
WITH {air.POSITIONS} SELECT state_id, icao24, observed_at, {air.POSITION_VALUES} FROM positions"""

AIR_COUNT_STREAM = f"""
WITH {air.POSITIONS}
SELECT {air.BUCKET} AS bucket_start, count(DISTINCT icao24) AS n_aircraft, n_aircraft > 100 AS busy
FROM located GROUP BY 1"""

# The two counts match as long as the watermark drops no late records.
AIR_COUNT_WATERMARK_STREAM = AIR_COUNT_STREAM

AIR_EMERGENCY_STREAM = """
WITH reports AS (
    SELECT DISTINCT icao24, squawk, observed_at FROM air_states
    WHERE icao24 IS NOT NULL AND observed_at IS NOT NULL AND squawk IN ('7500', '7600', '7700')
),
marked AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w) <= 1800000000)
        IS NOT TRUE AS opens
    FROM reports WINDOW w AS (PARTITION BY icao24, squawk ORDER BY observed_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY icao24, squawk ORDER BY observed_at) AS alert_no
    FROM marked
)
SELECT icao24, squawk, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS n_reports
FROM numbered GROUP BY icao24, squawk, alert_no"""

AIR_LIVE_MAP_STREAM = f"""
WITH {air.POSITIONS}
SELECT icao24, observed_at, callsign, longitude, latitude, altitude,
    min(fetched_at) OVER (PARTITION BY icao24) AS first_seen,
    epoch_us(max(observed_at) OVER ()) - epoch_us(observed_at) <= 600000000 AS is_live
FROM located
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY observed_at DESC, state_id) = 1"""

ROAD_SIGHTINGS_STREAM = f"""
WITH {road.EVENTS}
SELECT DISTINCT run_at, warning_id, run_at = (SELECT max(run_at) FROM answers) AS is_current
FROM road_events WHERE accepted"""

SHIP_INGEST_STREAM = ship.SHIP_INGEST

SHIP_SUBSCRIPTION_STREAM = f"""
WITH {ship.MESSAGES}
SELECT message_id, received_at, message_type, mmsi, payload FROM messages
WHERE message_type = 'ShipStaticData' OR (message_type = 'PositionReport' AND {IN_GERMAN_BOX})"""

SHIP_DESTINATION_WEATHER_STREAM = f"""
WITH {ship.MESSAGES}, {ship.newest_weather()}
SELECT c.*, w.destination AS weather_destination, temperature_2m, wind_speed_10m
FROM last_corrections c
LEFT JOIN newest_weather w ON w.destination_name = lower(trim(c.destination, ' '))"""
