"""Forecast regional aircraft counts from their daily seasonality.

A count is modelled as the product of the region's mean, a smooth daily curve shared by all regions,
and a regional adjustment for that part of the day. The last two factors are shrunk towards 1, so
with little history the forecast falls back to the region's mean.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count_distinct,
    floor,
    greatest,
    lit,
    pmod,
    sin,
    unix_seconds,
    zeroifnull,
)

from trilane.functions.geo import grid_cell, point
from trilane.functions.times import DAY, HOUR
from trilane.plans.air.states import bucket_start, read_positions
from trilane.sources.scratch import checkpoint_with_metrics

CELLS_PER_DEGREE = 0.5
HORIZON_SECONDS = DAY

_CELL = ["cell_x", "cell_y"]
_HARMONICS = 3
_DAY_PART_SECONDS = 3 * HOUR
# Prior strengths: the sample size at which the data gets half the weight. Measured in buckets for
# the shared curve and in aircraft for the regional adjustments.
_CURVE_PRIOR_BUCKETS = 12
_REGION_PRIOR_AIRCRAFT = 2000.0


def regional_counts(positions: DataFrame) -> DataFrame:
    """Count distinct aircraft per bucket and two-degree grid cell, omitting empty cells."""
    with_cells = positions.withColumns(grid_cell(point(), CELLS_PER_DEGREE))
    by_bucket = with_cells.groupBy(bucket_start(), *_CELL)
    return by_bucket.agg(count_distinct("icao24").alias("n_aircraft"))


class DailySeasonalityModel(NamedTuple):
    """A fitted model of regional means, a shared daily curve and regional adjustment factors."""

    overall_level: float
    levels: DataFrame
    curve: LinearRegressionModel
    departures: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> DailySeasonalityModel | None:
        """Fit the model to the output of ``regional_counts``, or return ``None`` if it is empty."""
        count = col("n_aircraft")
        global_mean, n_buckets = history.agg(
            avg(count), count_distinct("bucket_start")
        ).first()
        if not n_buckets:
            return None
        levels = history.groupBy(_CELL).agg(avg(count).alias("level"))
        train_df = _with_time_of_day(history.join(levels, _CELL))
        curve = LinearRegression(
            featuresCol="waves",
            labelCol="relative",
            weightCol="level",
            predictionCol="rhythm",
            regParam=_CURVE_PRIOR_BUCKETS / n_buckets,
            standardization=False,
            solver="normal",
        ).fit(train_df.withColumn("relative", count / col("level")))
        expected = col("level") * greatest("rhythm", lit(0.0))
        adjustment = (F.sum(count) + _REGION_PRIOR_AIRCRAFT) / (
            F.sum(expected) + _REGION_PRIOR_AIRCRAFT
        )
        by_day_part = curve.transform(train_df).groupBy(*_CELL, "day_part")
        return cls(
            global_mean, levels, curve, by_day_part.agg(adjustment.alias("departure"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``: the expected count per bucket and cell, given that it has traffic."""
        features_df = (
            _with_time_of_day(df)
            .join(self.levels, _CELL, "left")
            .join(self.departures, [*_CELL, "day_part"], "left")
            .fillna({"level": self.overall_level, "departure": 1.0})
        )
        predicted = greatest(col("level") * col("rhythm") * col("departure"), lit(1.0))
        return self.curve.transform(features_df).select(
            *df.columns, predicted.alias("predicted")
        )


def _with_time_of_day(df: DataFrame) -> DataFrame:
    second_of_day = pmod(unix_seconds("bucket_start"), lit(DAY))

    def fourier_terms(harmonic: int) -> tuple[Column, Column]:
        angle = second_of_day * (2 * math.pi * harmonic / DAY)
        return sin(angle), cos(angle)

    features = array(
        *(term for k in range(1, _HARMONICS + 1) for term in fourier_terms(k))
    )
    return df.withColumns(
        {
            "waves": array_to_vector(features),
            "day_part": floor(second_of_day / _DAY_PART_SECONDS),
        }
    )


def backtest(counts: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Hold out the latest counts, train on the rest and return the holdout with predictions."""
    start_seconds = unix_seconds("bucket_start")
    counts, metrics = checkpoint_with_metrics(
        counts, newest=zeroifnull(F.max(start_seconds))
    )
    is_holdout = start_seconds > metrics["newest"] - horizon_seconds
    model = DailySeasonalityModel.fit(counts.filter(~is_holdout))
    if model is None:
        return counts.filter(is_holdout).withColumn("predicted", lit(0.0))
    return model.predict(counts.filter(is_holdout))


def air_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's ten-minute aircraft counts per region from the preceding days."""
    return backtest(regional_counts(read_positions(spark, data_dir)))
