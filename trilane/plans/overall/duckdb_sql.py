"""DuckDB SQL equivalents of the queries that span air, road and ship traffic."""

from trilane.plans.air import duckdb_sql as air
from trilane.plans.duckdb_sql import ON_GLOBE, format_berlin_time, slot
from trilane.plans.road import duckdb_sql as road
from trilane.plans.ship import duckdb_sql as ship

ALL_FEEDS_LOAD = f"""
WITH {air.STORED}, {road.LOADED}, {road.LISTED_HIGHWAYS}, {ship.MERGED_POSITIONS}, {ship.fetched_weather_cte("merged")}
SELECT 'aircraft' AS table_name, 0::BIGINT AS n_before, count(DISTINCT icao24) AS n_after FROM kept
UNION ALL SELECT 'air_positions', 0, count(*) FROM positions
UNION ALL SELECT 'highways', (SELECT count(*) FROM highways), count(highway_name) FROM (
    SELECT highway_name FROM highways UNION SELECT highway_name FROM listed
    UNION SELECT request_key FROM answers WHERE service <> 'roads' AND body IS NOT NULL)
UNION ALL SELECT 'road_runs', (SELECT count(*) FROM road_runs), count(*)
    FROM (SELECT run_at FROM road_runs UNION SELECT run_at FROM answers)
UNION ALL SELECT 'road_warnings', (SELECT count(*) FROM road_warnings), count(*)
    FROM loaded_warnings
UNION ALL SELECT 'road_sightings', (SELECT count(*) FROM road_sightings), count(*)
    FROM loaded_sightings
UNION ALL SELECT 'ship_positions', (SELECT count(*) FROM ship_positions), count(*) FROM merged
UNION ALL SELECT 'destination_weather', (SELECT count(*) FROM destination_weather), count(*)
    FROM (SELECT destination FROM destination_weather UNION SELECT destination FROM fetched)"""

KEY_UNIQUENESS_CHECK = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT 'air_states' AS table_name, icao24 AS key_text, NULL::BIGINT AS key_number,
        observed_at AS key_time
    FROM air_states WHERE icao24 IS NOT NULL AND observed_at IS NOT NULL
    UNION ALL SELECT 'airlines', icao, NULL, NULL FROM airlines WHERE icao IS NOT NULL
    UNION ALL SELECT 'ship_messages', NULL, message_id, NULL FROM ship_messages
    UNION ALL SELECT 'ship_positions', NULL, mmsi, reported_at FROM ship_positions
    UNION ALL SELECT 'road_sightings', warning_id, run_id, NULL FROM road_sightings
    UNION ALL SELECT 'destination_weather', {ship.NAME}, NULL, NULL FROM destination_weather
)
GROUP BY ALL HAVING n_rows > 1"""

FOREIGN_KEY_CHECK = """
SELECT 'warning_highway' AS reference_name, warning_id, highway_id, NULL::BIGINT AS run_id
    FROM road_warnings ANTI JOIN highways USING (highway_id)
UNION ALL SELECT 'sighting_warning', warning_id, NULL, run_id
    FROM road_sightings ANTI JOIN road_warnings USING (warning_id)
UNION ALL SELECT 'sighting_run', warning_id, NULL, run_id
    FROM road_sightings ANTI JOIN road_runs USING (run_id)"""


def _column_profiles_sql(
    table: str, string_columns: str, other_columns: str = ""
) -> str:
    invalid_conditions = {
        "latitude": "abs(latitude) > 90",
        "longitude": "abs(longitude) > 180",
    }
    invalid_conditions |= {
        name: f"regexp_full_match({name}, ' *')" for name in string_columns.split()
    }
    invalid_conditions |= dict.fromkeys(other_columns.split(), "false")
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({name}) AS n_null, count(*) FILTER ({condition}) AS n_invalid FROM {table}"""
        for name, condition in invalid_conditions.items()
    )


REQUIRED_FIELD_CHECK = f"""
SELECT *, n_null = 0 AND n_invalid = 0 AS passed FROM (
    {_column_profiles_sql("air_states", "icao24 callsign", "observed_at")}
    UNION ALL {_column_profiles_sql("road_warnings", "title description event_type")}
    UNION ALL {_column_profiles_sql("ship_positions", "destination", "mmsi reported_at")}
    UNION ALL {_column_profiles_sql("destination_weather", "weather")}
)"""

FEED_OUTAGES = """
WITH served AS (
    SELECT 'air' AS feed, 600 AS seconds, floor(epoch(fetched_at) / 600)::BIGINT AS slot
        FROM air_states
    UNION SELECT 'road', 600, floor(epoch(run_at) / 600)::BIGINT
        FROM road_runs SEMI JOIN road_sightings USING (run_id)
    UNION SELECT 'ship', 1800, floor(epoch(received_at) / 1800)::BIGINT FROM ship_messages
),
gaps AS (SELECT *, lead(slot) OVER (PARTITION BY feed ORDER BY slot) AS next_slot FROM served)
SELECT feed, to_timestamp((slot + 1) * seconds) AS outage_start,
    to_timestamp(next_slot * seconds) AS outage_end, next_slot - slot - 1 AS n_missed_runs
FROM gaps WHERE n_missed_runs > 0"""

FEED_LATENCY = f"""
WITH {ship.MESSAGES},
deliveries AS (
    SELECT 'air' AS feed, observed_at AS happened, fetched_at AS arrived FROM air_states
    UNION ALL SELECT 'ship', sent_at, received_at FROM messages WHERE kind = 'position'
)
SELECT feed, {slot("arrived", 3600)} AS hour_start, count(*) AS n_rows,
    count(*) FILTER (delay > 60) AS n_over_minute, count(*) FILTER (delay > 3600) AS n_over_hour,
    count(*) FILTER (delay > 86400) AS n_over_day, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived) - epoch_us(happened)) / 1e6 AS delay FROM deliveries)
WHERE happened IS NOT NULL GROUP BY ALL"""

TRAFFIC_DENSITY_GRID = f"""
WITH {air.POSITIONS},
points AS (
    SELECT 'air' AS traffic_mode, icao24 AS object_id, latitude, longitude FROM positions
    UNION ALL SELECT 'road', warning_id, latitude, longitude FROM road_warnings
    UNION ALL SELECT 'ship', mmsi::VARCHAR, latitude, longitude FROM ship_positions
)
SELECT traffic_mode, cells_per_degree, floor(longitude * cells_per_degree)::INT AS cell_x,
    floor(latitude * cells_per_degree)::INT AS cell_y,
    count(*) AS n_points, count(DISTINCT object_id) AS n_objects
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM points WHERE {ON_GLOBE})
GROUP BY ALL"""

TRAFFIC_HOURLY_OVERVIEW = f"""
WITH {air.POSITIONS},
seen AS (
    SELECT *, floor(epoch(seen_at) / 3600)::BIGINT AS hour FROM (
        SELECT observed_at AS seen_at, icao24 FROM located
        UNION ALL BY NAME SELECT reported_at AS seen_at, mmsi FROM ship_positions
        UNION ALL BY NAME SELECT run_at AS seen_at, warning_id
            FROM road_sightings JOIN road_runs USING (run_id)
    )
)
SELECT to_timestamp(hour * 3600) AS hour_start,
    {format_berlin_time("to_timestamp(hour * 3600)")} AS local_text,
    count(DISTINCT icao24) AS n_aircraft, count(DISTINCT mmsi) AS n_ships,
    count(DISTINCT warning_id) AS n_road_events
FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM seen)
LEFT JOIN seen USING (hour) GROUP BY hour"""
