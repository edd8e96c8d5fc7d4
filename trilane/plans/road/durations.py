"""Predict road event durations, measured as the number of runs that list the event.

The model is a sparse linear regression of log duration on the event's text tokens, type and
location. Every fifth highway is held out from training so that prediction quality can be
evaluated from the output.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    format_string,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    stddev_pop,
    when,
)

from trilane.functions.geo import grid_cell, point
from trilane.functions.text import restore_line_breaks
from trilane.plans.road.store import RUNS, SIGHTINGS, WARNINGS, read_road_tables
from trilane.sources.scratch import checkpoint_with_metrics

HOLD_OUT_EVERY = 5
# All terms, however rare, are hashed into this many features.
N_FEATURES = 2**16
# Minimum effect on log duration, in standard errors, for a term to get a nonzero coefficient.
_EVIDENCE = 1.5


def observed_durations(
    warnings: DataFrame, sightings: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return observed warnings with ``n_runs`` and ``is_open`` (listed in the latest run)."""
    is_latest_run = col("run_at") == runs.agg(F.max("run_at")).scalar()
    durations = (
        sightings.distinct()
        .join(runs.withColumn("in_newest", is_latest_run), "run_id")
        .groupBy("warning_id")
        .agg(bool_or("in_newest").alias("is_open"), count("*").alias("n_runs"))
    )
    return warnings.join(durations, "warning_id")


def _terms() -> Column:
    text = lower(concat_ws(" ", "title", restore_line_breaks("description")))
    categorical_terms = array(
        concat(lit("type="), "event_type"),
        format_string("cell=%d/%d", *grid_cell(point(), 0.5).values()),
    )
    return array_union(
        categorical_terms, regexp_extract_all(text, lit(r"\p{L}{3,}"), 0)
    )


def predict_durations(events: DataFrame, held_out: Column) -> DataFrame:
    """Train on closed events that are not ``held_out`` and predict durations for the rest."""
    is_training = col("trains")
    examples, metrics = checkpoint_with_metrics(
        events.select(
            "warning_id",
            "is_open",
            "n_runs",
            (~col("is_open") & ~held_out).alias("trains"),
            _terms().alias("terms"),
        ),
        training_rows=count_if(is_training),
        longest=F.max(when(is_training, col("n_runs"))),
        deviation=stddev_pop(when(is_training, log("n_runs"))),
    )
    to_score = examples.filter(~is_training)
    if not metrics["training_rows"]:
        return to_score.select(
            "warning_id", "is_open", "n_runs", lit(1.0).alias("predicted_runs")
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    )
    penalty = _EVIDENCE * metrics["deviation"] / math.sqrt(metrics["training_rows"])
    regression = LinearRegression(
        regParam=penalty, elasticNetParam=0.9, solver="l-bfgs", tol=1e-3
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        examples.filter(is_training).withColumn("label", log("n_runs"))
    )
    clipped_runs = least(greatest(exp("prediction"), lit(1.0)), lit(metrics["longest"]))
    return model.transform(to_score).select(
        "warning_id", "is_open", "n_runs", clipped_runs.alias("predicted_runs")
    )


def road_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration, in runs, of open road events and events on held-out highways."""
    events = observed_durations(
        *read_road_tables(spark, data_dir, WARNINGS, SIGHTINGS, RUNS)
    )
    return predict_durations(events, held_out=col("highway_id") % HOLD_OUT_EVERY == 0)
