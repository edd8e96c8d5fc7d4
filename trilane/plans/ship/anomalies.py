"""Detect ship tracks that are anomalous relative to other ships in the same area.

Each report is assigned a movement class. A grid cell's baseline is the share of its ships observed
in each class. Scoring is leave-one-out and counts distinct ships, so neither the scored ship nor
one that reports frequently can bias the baseline. Shares are smoothed towards a global prior,
which dominates in cells with few other ships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log,
    log2,
    struct,
    when,
    zeroifnull,
)

from trilane.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    great_circle_km,
    grid_cell,
    point,
)
from trilane.functions.times import HOUR, utc_day
from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, previous
from trilane.operators.ranking import with_global_rank
from trilane.plans.ship.reports import is_still, known_cog, known_sog, read_fixes
from trilane.plans.ship.store import REPORT_KEY
from trilane.plans.ship.tracks import leg_seconds
from trilane.sources.scratch import checkpoint

CELLS_PER_DEGREE = 8
# Maximum plausible speed; a leg that exceeds it starts or ends at an invalid position.
IMPOSSIBLE_KNOTS = 60.0
POSITION_ERROR_KM = 1.0
DRIFT_KNOTS = 1.5
# A movement class is anomalous in a cell if at most this share of the other ships exhibits it.
RARE_MOVEMENT_THRESHOLD = 0.01

# Weight of the global prior, as a pseudocount of ships in the cell.
_PRIOR_SHIPS = 2.0
# Pseudocount of normal reports added to each track to dampen the scores of very short tracks.
_PRIOR_REPORTS = 3
_CELL_COLUMNS = ["cell_x", "cell_y"]
_MOVEMENT_COLUMNS = ["manner", "speed_band", "quadrant"]
# Anomaly label for each movement type, in descending order of severity.
_ANOMALY_TYPES = {
    "jump": "false_position",
    "drift": "drifting",
    "still": "loitering",
    "under_way": "off_pattern",
}


def count_reports_by_movement(fixes: DataFrame) -> DataFrame:
    """Count reports per ship, UTC day, grid cell and movement class."""
    max_speed_kmh = IMPOSSIBLE_KNOTS * KM_PER_NAUTICAL_MILE
    max_distance_km = POSITION_ERROR_KM + max_speed_kmh * leg_seconds() / HOUR
    movement_type = (
        when(great_circle_km(point("previous."), point()) > max_distance_km, "jump")
        .when(is_still(), "still")
        .when(known_sog() < DRIFT_KNOTS, "drift")
        .when(known_sog().isNotNull() & known_cog().isNotNull(), "under_way")
        .otherwise("unknown")
    )

    def bucket_if_under_way(value: Column) -> Column:
        return when(col("manner") == "under_way", floor(value)).otherwise(0)

    return (
        KeyedOrder.fit(fixes, *REPORT_KEY)
        .scan(fixes, previous=previous("reported_at", "latitude", "longitude"))
        .withColumns(grid_cell(point(), CELLS_PER_DEGREE) | {"manner": movement_type})
        .groupBy(
            "mmsi",
            utc_day("reported_at").alias("track_day"),
            *_CELL_COLUMNS,
            "manner",
            bucket_if_under_way(log(4.0, col("sog") / DRIFT_KNOTS)).alias("speed_band"),
            bucket_if_under_way(col("cog") / 90).alias("quadrant"),
        )
        .agg(count("*").alias("n_reports"))
    )


def compute_movement_baseline(report_counts: DataFrame) -> DataFrame:
    """Compute the smoothed leave-one-out ``share`` of ships per grid cell and movement class."""
    movements = report_counts.select("mmsi", *_CELL_COLUMNS, *_MOVEMENT_COLUMNS).filter(
        col("manner") != "unknown"
    )
    class_counts = movements.groupBy(*_CELL_COLUMNS, *_MOVEMENT_COLUMNS).agg(
        count_distinct("mmsi").alias("n_showing")
    )
    cell_counts = movements.groupBy(_CELL_COLUMNS).agg(
        count_distinct("mmsi").alias("n_visiting")
    )
    global_counts = class_counts.groupBy(_MOVEMENT_COLUMNS).agg(
        F.sum("n_showing").alias("n_anywhere")
    )
    prior = col("n_anywhere") / cell_counts.agg(F.sum("n_visiting")).scalar()
    n_others_in_class = col("n_showing") - 1
    n_others_in_cell = col("n_visiting") - 1
    share = (n_others_in_class + _PRIOR_SHIPS * prior) / (
        n_others_in_cell + _PRIOR_SHIPS
    )
    # Cap the share of position jumps so that common ones, e.g. to (0, 0), are still anomalous.
    capped_share = when(
        col("manner") == "jump", least(share, lit(RARE_MOVEMENT_THRESHOLD**2))
    )
    return (
        class_counts.join(cell_counts, _CELL_COLUMNS)
        .join(global_counts, _MOVEMENT_COLUMNS)
        .select(
            *_CELL_COLUMNS,
            *_MOVEMENT_COLUMNS,
            capped_share.otherwise(share).alias("share"),
        )
    )


def rank_track_anomalies(fixes: DataFrame) -> DataFrame:
    """Rank daily ship tracks by the sum of their maximum and smoothed mean report surprisal."""
    report_counts = checkpoint(count_reports_by_movement(fixes))
    n_reports = col("n_reports")
    surprisal = zeroifnull(-log2("share"))
    n_anomalous = when(col("share") <= RARE_MOVEMENT_THRESHOLD, n_reports).otherwise(0)
    anomaly_counts = (
        F.sum(when(col("manner") == movement_type, n_anomalous).otherwise(0)).alias(
            f"n_{name}"
        )
        for movement_type, name in _ANOMALY_TYPES.items()
    )
    mean_surprisal = F.sum(surprisal * n_reports) / (F.sum(n_reports) + _PRIOR_REPORTS)
    most_anomalous_cell = F.max(struct(surprisal, *_CELL_COLUMNS))
    baseline = compute_movement_baseline(report_counts)
    tracks = (
        lookup_join(
            report_counts,
            baseline,
            [*_CELL_COLUMNS, *_MOVEMENT_COLUMNS],
            "left",
            spread_by="mmsi",
        )
        .groupBy("mmsi", "track_day")
        .agg(
            (F.max(surprisal) + mean_surprisal).alias("score"),
            F.sum(n_reports).alias("n_reports"),
            *anomaly_counts,
            ((most_anomalous_cell["cell_y"] + 0.5) / CELLS_PER_DEGREE).alias(
                "near_latitude"
            ),
            ((most_anomalous_cell["cell_x"] + 0.5) / CELLS_PER_DEGREE).alias(
                "near_longitude"
            ),
        )
    )
    labels_by_severity = (
        when(col(f"n_{name}") > 0, name) for name in _ANOMALY_TYPES.values()
    )
    classified = checkpoint(
        tracks.withColumn("finding", coalesce(*labels_by_severity, lit("normal")))
    )
    ranked = with_global_rank(
        classified, -col("score"), ["mmsi", "track_day"], "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *classified.columns)


def ship_track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily ship tracks by their deviation from the local movement baseline."""
    return rank_track_anomalies(read_fixes(spark, data_dir))
