"""The library's named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from trilane.plans.air.airlines import airline_country_shares, airline_top_shares
from trilane.plans.air.airports import airport_locations
from trilane.plans.air.callsigns import aircraft_callsign_history
from trilane.plans.air.corridors import air_corridor_discovery
from trilane.plans.air.counts import (
    air_count_change,
    air_count_headline,
    air_count_series,
)
from trilane.plans.air.dashboard import air_dashboard_refresh
from trilane.plans.air.estimates import air_altitude_quantiles, air_distinct_estimates
from trilane.plans.air.forecast import air_count_forecast
from trilane.plans.air.geofence import air_country_assignment, air_run_validation
from trilane.plans.air.ingest import air_aircraft_upsert, air_ingest
from trilane.plans.air.logbook import air_logbook_refresh
from trilane.plans.air.maps import (
    air_altitude_map_points,
    air_latest_positions,
    air_map_sample,
)
from trilane.plans.air.network import airport_connections, airport_importance
from trilane.plans.air.phases import air_flight_phase_clusters
from trilane.plans.air.routes import (
    air_positions_to_flights,
    air_route_flows,
    air_route_lookup,
)
from trilane.plans.air.separation import air_nearest_traffic
from trilane.plans.air.tracks import (
    air_border_crossings,
    air_country_traffic,
    air_flight_segments,
    air_position_jumps,
    air_trajectories,
)
from trilane.plans.overall.audit import store_integrity_audit
from trilane.plans.overall.feeds import all_feeds_load, feeds_to_pages_refresh
from trilane.plans.overall.overview import traffic_density_grid, traffic_hourly_overview
from trilane.plans.overall.quality import (
    feed_latency,
    feed_outages,
    foreign_key_check,
    key_uniqueness_check,
    required_field_check,
)
from trilane.plans.road.dashboard import (
    road_dashboard_refresh,
    road_description_wrap,
    road_event_table,
    road_headline,
)
from trilane.plans.road.durations import road_duration_model
from trilane.plans.road.feed import (
    road_delay_by_highway,
    road_event_parse,
    road_event_revisions,
    road_list_check,
    road_run_validation,
)
from trilane.plans.road.history import (
    road_event_episodes,
    road_highway_daily_load,
    road_run_changes,
)
from trilane.plans.road.hotspots import road_hotspot_clusters
from trilane.plans.road.ingest import assign_highway_ids, road_ingest
from trilane.plans.road.retention import road_cascade_delete
from trilane.plans.road.roadworks import road_warnings_at_roadworks
from trilane.plans.ship.anomalies import ship_track_anomalies
from trilane.plans.ship.dashboard import (
    destination_weather_cards,
    ship_cards,
    ship_dashboard_refresh,
    ship_map_points,
    ship_random_pick,
)
from trilane.plans.ship.destinations import (
    destination_fuzzy_match,
    destination_inbound_summary,
    ship_arrival_estimates,
)
from trilane.plans.ship.ingest import ship_destination_backfill, ship_ingest
from trilane.plans.ship.messages import (
    destination_heavy_hitters,
    ship_destination_as_of,
    ship_destination_history,
    ship_message_dispatch,
)
from trilane.plans.ship.models import ship_destination_model, ship_status_model
from trilane.plans.ship.runs import ship_run_commits
from trilane.plans.ship.tracks import (
    ship_daily_distance,
    ship_stops,
    ship_track_simplify,
)
from trilane.plans.ship.waters import (
    ship_close_encounters,
    ship_mooring_areas,
    ship_port_calls,
)
from trilane.plans.ship.weather import (
    destination_refresh_queue,
    destination_weather_refresh,
    ship_ingest_with_weather,
)
from trilane.streaming.air import (
    air_count_stream,
    air_count_watermark_stream,
    air_emergency_stream,
    air_live_map_stream,
    air_positions_stream,
)
from trilane.streaming.road import road_sightings_stream
from trilane.streaming.ship import (
    ship_destination_weather_stream,
    ship_ingest_stream,
    ship_subscription_stream,
)

__all__ = sorted(name for name, value in dict(globals()).items() if callable(value))
