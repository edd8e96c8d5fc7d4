"""Models that impute missing navigational statuses and destinations.

One in five ships is held out of training so that accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    radians,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trilane.functions.destinations import is_known_destination, normalize_place_name
from trilane.functions.geo import great_circle_km, grid_cell, point
from trilane.functions.times import HOUR
from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, next_row, previous
from trilane.plans.ship.reports import is_moving, known_cog, known_sog, read_fixes
from trilane.plans.ship.store import REPORT_KEY, read_ship_positions
from trilane.plans.ship.tracks import leg_seconds
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

HOLDOUT_MODULUS = 5
UNDEFINED_STATUS = 15

_MISSING_SENTINEL = -1000.0
# Grid resolutions for the visited-cell features. Course features use the middle resolution.
_CELLS_PER_DEGREE = (2, 8, 32)
# Pseudocount added to each feature's ship count to down-weight features with low support.
_SMOOTHING = 1


def _is_held_out() -> Column:
    return col("mmsi") % HOLDOUT_MODULUS == 0


def build_movement_features(positions: DataFrame) -> DataFrame:
    """Return each report's key and status, with movement features from it and adjacent reports."""
    reports = positions.withColumns({"sog": known_sog(), "cog": known_cog()})
    with_adjacent = KeyedOrder.fit(reports, *REPORT_KEY).scan(
        reports,
        previous=previous("reported_at", "latitude", "longitude", "sog", "cog"),
        next=next_row("sog"),
    )
    speeds = [col(name) for name in ("sog", "previous.sog", "next.sog")]
    features = {
        "speed": coalesce(*speeds),
        "slowest": least(*speeds),
        "fastest": greatest(*speeds),
        "leg_kmh": try_divide(
            great_circle_km(point("previous."), point()), leg_seconds() / HOUR
        ),
        "steadiness": cos(radians(col("cog") - col("previous.cog"))),
    }
    return with_adjacent.select(
        *REPORT_KEY,
        "navigational_status",
        *(
            coalesce(value, lit(_MISSING_SENTINEL)).alias(name)
            for name, value in features.items()
        ),
    )


def predicted_statuses(
    positions: DataFrame, held_out: Column, seed: int = 0
) -> DataFrame:
    """Train a decision tree and predict the status of unlabelled and ``held_out`` reports."""
    status = col("navigational_status")
    has_label = coalesce(status.between(0, UNDEFINED_STATUS - 1), lit(False))
    is_training = has_label & ~held_out
    examples, metrics = checkpoint_with_metrics(
        build_movement_features(positions), training=count_if(is_training)
    )
    passthrough_cols = [*REPORT_KEY, "navigational_status"]

    if metrics["training"]:
        feature_cols = [
            name for name in examples.columns if name not in passthrough_cols
        ]
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples)
        # Declare the number of classes so the classifier does not need a pass to infer it.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": UNDEFINED_STATUS}}
        label = status.cast("double").alias("label", metadata=label_metadata)
        tree = DecisionTreeClassifier(
            maxDepth=7, maxBins=64, minInstancesPerNode=10, seed=seed
        )
        model = tree.fit(vectors.filter(is_training).select("features", label))
        predictions = model.transform(vectors.filter(~is_training))
    else:
        predictions = examples.withColumn("prediction", lit(None))
    return predictions.select(
        *passthrough_cols,
        has_label.alias("held_out"),
        col("prediction").cast("int").alias("predicted_status"),
    )


def build_track_features(fixes: DataFrame) -> DataFrame:
    """Hash each ship's visited cells and per-cell course quadrants into distinct features."""
    max_resolution = max(_CELLS_PER_DEGREE)
    cell = grid_cell(point(), max_resolution)
    quadrant = coalesce(when(is_moving(), floor(known_cog() / 90)), lit(-1))

    def hash_feature(cells_per_degree: int, *extra_cols: str) -> Column:
        coarse_cell = (
            floor(col(axis) * cells_per_degree / max_resolution) for axis in cell
        )
        return xxhash64(lit(cells_per_degree), *coarse_cell, *extra_cols)

    features = array(
        *map(hash_feature, _CELLS_PER_DEGREE),
        hash_feature(_CELLS_PER_DEGREE[1], "quadrant"),
    )
    return (
        fixes.withColumns(cell | {"quadrant": quadrant})
        .select("mmsi", explode(features).alias("trait"))
        .distinct()
    )


def predicted_destinations(fixes: DataFrame, held_out: Column) -> DataFrame:
    """Predict a destination for each ship that has none or is ``held_out``.

    Training maps each feature (``trait``) to its most frequent destination and a confidence score.
    Prediction is a weighted vote over a ship's features. The model is a lookup table joined on
    ``trait``, so it scales to any number of ports.
    """
    name = normalize_place_name("destination")
    ships = checkpoint(
        fixes.groupBy("mmsi", "destination")
        .agg(F.max("reported_at").alias("reported_at"))
        .groupBy("mmsi")
        .agg(
            max_by(name, when(is_known_destination(name), col("reported_at"))).alias(
                "destination_name"
            )
        )
    )
    is_training = col("destination_name").isNotNull() & ~held_out
    training_ships = ships.filter(is_training).withColumnRenamed(
        "destination_name", "predicted_name"
    )
    features = checkpoint(build_track_features(fixes))

    top_destination = max_by("predicted_name", struct("votes", "predicted_name"))
    model = (
        features.join(training_ships, "mmsi")
        .groupBy("trait", "predicted_name")
        .agg(count("*").alias("votes"))
        .groupBy("trait")
        .agg(
            top_destination.alias("predicted_name"),
            (F.max("votes") / (F.sum("votes") + _SMOOTHING)).alias("certainty"),
        )
    )

    ships_to_score = ships.filter(~is_training)
    # Sum votes as decimals so that tie-breaking does not depend on row order.
    vote_results = (
        lookup_join(
            features.join(ships_to_score, "mmsi", "left_semi"),
            model,
            ["trait"],
            spread_by="mmsi",
        )
        .groupBy("mmsi", "predicted_name")
        .agg(F.sum(F.pow("certainty", 2).cast("decimal(8, 7)")).alias("votes"))
        .groupBy("mmsi")
        .agg(top_destination.alias("elected"))
    )
    majority_class = (
        training_ships.groupBy("predicted_name")
        .agg(count("*").alias("votes"))
        .agg(top_destination)
    )
    prediction = coalesce("elected", majority_class.scalar()).alias("predicted_name")
    return ships_to_score.join(vote_results, "mmsi", "left").select(
        "mmsi", "destination_name", prediction
    )


def ship_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict undefined and held-out navigational statuses from ship movement."""
    return predicted_statuses(read_ship_positions(spark, data_dir), _is_held_out())


def ship_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict destinations from tracks for ships that never reported one or are held out."""
    return predicted_destinations(read_fixes(spark, data_dir), _is_held_out())
