"""Load all feeds into one store directory, refresh the dashboard pages and compact the stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trilane.functions.geo import GERMANY_BBOX, BoundingBox
from trilane.operators.unions import row_counts, tagged_union
from trilane.plans.air import dashboard as air_page
from trilane.plans.air import store as air
from trilane.plans.air.airlines import read_airline_lookup
from trilane.plans.air.ingest import load_landed_air
from trilane.plans.air.routes import ROUTE_LOOKBACK_HOURS
from trilane.plans.loading import create_missing_tables
from trilane.plans.road import dashboard as road_page
from trilane.plans.road import store as road
from trilane.plans.road.ingest import load_landed_roads
from trilane.plans.ship import dashboard as ship_page
from trilane.plans.ship import store as ship
from trilane.plans.ship.weather import load_landed_ships
from trilane.session import run_concurrently
from trilane.sources.scratch import new_folder
from trilane.sources.store import Snapshot, Store, Table, open_store


@dataclass(frozen=True)
class LoadOptions:
    """Options for the feed loads. Without ``boxes``, all ship messages are loaded."""

    lookback_hours: float = ROUTE_LOOKBACK_HOURS
    keep_known_route: bool = False
    refuse_repeats: bool = False
    drop_untimed: bool = False
    boxes: Sequence[BoundingBox] | None = None


class Feed(NamedTuple):
    """A feed's main tables, its load function, and the dashboard page built from its store."""

    tables: tuple[Table, ...]
    load: Callable[[Store, str, LoadOptions], None]
    page_name: str
    build_page: Callable[[Snapshot, str, Store], Snapshot]


def _load_air(store: Store, data_dir: str, options: LoadOptions) -> None:
    load_landed_air(store, data_dir, options.keep_known_route, options.lookback_hours)


def _load_roads(store: Store, data_dir: str, options: LoadOptions) -> None:
    load_landed_roads(store, data_dir, options.refuse_repeats)


def _load_ships(store: Store, data_dir: str, options: LoadOptions) -> None:
    load_landed_ships(store, data_dir, options.drop_untimed, options.boxes)


def _build_air_page(state: Snapshot, data_dir: str, page: Store) -> Snapshot:
    return air_page.refresh_air_page(
        state, read_airline_lookup(state.spark, data_dir), page
    )


def _build_road_page(state: Snapshot, data_dir: str, page: Store) -> Snapshot:
    return road_page.refresh_road_page(road.RoadTables.stored(state), page)


def _build_ship_page(state: Snapshot, data_dir: str, page: Store) -> Snapshot:
    return ship_page.refresh_ship_page(
        ship.stored_positions(state), state.read(ship.WEATHER), page
    )


FEEDS = {
    air.STORE_NAME: Feed(
        (air.AIRCRAFT, air.POSITIONS), _load_air, air_page.PAGE_NAME, _build_air_page
    ),
    road.STORE_NAME: Feed(
        road.ROAD_TABLES, _load_roads, road_page.PAGE_NAME, _build_road_page
    ),
    ship.STORE_NAME: Feed(
        (ship.REPORTS, ship.WEATHER), _load_ships, ship_page.PAGE_NAME, _build_ship_page
    ),
}


def all_feeds_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
    take_over: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
    keep_known_route: bool = False,
    refuse_repeats: bool = False,
    drop_untimed: bool = False,
    boxes: Sequence[BoundingBox] | None = None,
) -> DataFrame:
    """Load each feed incrementally and return every table's row count before and after.

    Feeds load concurrently, each under its own lease and with its own commits. If one fails, the
    others finish before its error is raised, and a retry processes only the remaining data.
    """
    store_dir = store_dir or new_folder(spark, "store")
    options = LoadOptions(
        lookback_hours, keep_known_route, refuse_repeats, drop_untimed, boxes
    )
    tables_before: dict[str, DataFrame] = {}
    tables_after: dict[str, DataFrame] = {}

    def load_feed(name: str) -> None:
        feed = FEEDS[name]
        store = open_store(spark, store_dir, name)
        with store.exclusive(take_over):
            create_missing_tables(store, data_dir, *feed.tables)
            tables_before.update(
                {table.name: store.read(table) for table in feed.tables}
            )
            feed.load(store, data_dir, options)
            tables_after.update(
                {table.name: store.read(table) for table in feed.tables}
            )

    run_concurrently(
        spark, *(partial(load_feed, name) for name in dict.fromkeys(feeds))
    )
    counts_before = row_counts("table_name", tables_before, "n_before")
    return counts_before.join(
        row_counts("table_name", tables_after, "n_after"), "table_name"
    )


def refresh_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Rebuild each feed's dashboard page from its store and return the row count per dataset."""

    def refresh_page(name: str) -> dict[str, DataFrame]:
        feed = FEEDS[name]
        snapshot = open_store(spark, store_dir, name).snapshot()
        page = feed.build_page(
            snapshot, data_dir, open_store(spark, store_dir, feed.page_name)
        )
        return {
            f"{feed.page_name}/{table}": page.read(table)
            for table in page.table_names()
        }

    pages = run_concurrently(
        spark, *(partial(refresh_page, name) for name in dict.fromkeys(feeds))
    )
    datasets = {name: df for page in pages for name, df in page.items()}
    return row_counts("data_set", datasets, "n_rows")


def read_map_points(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the union of the map points from the three stored dashboard pages."""
    pages = {
        name: open_store(spark, store_dir, FEEDS[name].page_name).snapshot()
        for name in FEEDS
    }
    ship_times = (
        pages["ship"].read("candidates").select("mmsi", "reported_at").distinct()
    )

    def select_points(
        df: DataFrame, id_col: str, label_col: str, time_col: str
    ) -> DataFrame:
        object_id = col(id_col).cast("string")
        points = df.select(object_id, label_col, time_col, "latitude", "longitude")
        return points.toDF("object_id", "label", "shown_at", "latitude", "longitude")

    aircraft = pages["air"].read("latest_positions")
    events = pages["road"].read("map_rows")
    ship_markers = pages["ship"].read("map_points").join(ship_times, "mmsi")
    points_by_page = {
        "air": select_points(aircraft, "icao24", "airline_name", "bucket_start"),
        "road": select_points(events, "warning_id", "highway_name", "run_at"),
        "ship": select_points(ship_markers, "mmsi", "point_label", "reported_at"),
    }
    return tagged_union("page", points_by_page)


def feeds_to_pages_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    boxes: Sequence[BoundingBox] = (GERMANY_BBOX,),
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> DataFrame:
    """Load all feeds, rebuild all dashboard pages from the store, and return their map points.

    Each feed's pipeline runs independently, so if one fails the others are still refreshed.
    """
    store_dir = store_dir or new_folder(spark, "store")

    def refresh_feed(name: str) -> None:
        all_feeds_load(
            spark,
            data_dir,
            store_dir,
            [name],
            lookback_hours=lookback_hours,
            boxes=boxes,
        )
        refresh_pages(spark, data_dir, store_dir, [name])

    run_concurrently(spark, *(partial(refresh_feed, name) for name in FEEDS))
    return read_map_points(spark, store_dir)


def compact_stores(
    spark: SparkSession, store_dir: str, feeds: Sequence[str] = tuple(FEEDS)
) -> list[str]:
    """Compact the small files left by incremental loads and return the unused directories."""
    unused_dirs = []
    for name in feeds:
        store = open_store(spark, store_dir, name)
        with store.exclusive():
            store.compact()
            unused_dirs += store.unused_folders()
    return unused_dirs
