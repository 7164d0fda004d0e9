"""Forecast each home's mean load for the next clock hour.

All meters share one linear model. It combines the previous hour's load, weighted towards its final minutes, with
the home's historical mean for that hour of day. All features are available before the forecast hour starts.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    forall,
    hour,
    lag,
    lit,
    sin,
    when,
)

from meterloom.functions.clock import (
    SECONDS_PER_HOUR,
    floor_to_hours,
    hours_interval,
    timestamp_ntz_literal,
    second_of_hour,
)
from meterloom.functions.parsing import is_finite
from meterloom.operators.cleaning import parse
from meterloom.schema import ACTIVE_POWER
from meterloom.session import materialize

# Time constant for the closing load: weights decay by a factor of e per five minutes before the end of the hour.
_CLOSING_SECONDS = 300
# A home's hourly profile is smoothed towards its overall mean, which is weighted as this many days of data.
_PROFILE_PRIOR_DAYS = 2
_RIDGE_PENALTY = 0.001
# Weights of the previous hour's closing load and the hourly profile in the prior forecast.
_PRIOR_CLOSING, _PRIOR_HABIT = 0.6, 0.4
# Strength of the prior forecast, in equivalent hours of training data.
_PRIOR_HOURS = 50


def _build_hourly_examples(readings: DataFrame) -> DataFrame:
    """Return the load and features (``inputs``) for each meter and hour whose previous hour also has readings."""
    timestamp = col("reading_ts")
    power = col(ACTIVE_POWER)
    recency_weight = exp(
        (second_of_hour(timestamp) - SECONDS_PER_HOUR) / _CLOSING_SECONDS
    )
    hourly_loads = (
        parse(readings, "meter_id", required=["reading_ts", ACTIVE_POWER])
        .groupBy("meter_id", floor_to_hours(timestamp).alias("hour_start"))
        .agg(
            avg(power).alias("actual_power"),
            F.min(power).alias("least"),
            (F.sum(recency_weight * power) / F.sum(recency_weight)).alias("closing"),
        )
        .withColumn("hour", hour("hour_start"))
    )
    # These windows process 8,760 rows per meter per year, regardless of the meter's sampling rate.
    meter_window = Window.partitionBy("meter_id").orderBy("hour_start")
    history_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = history_window.partitionBy("meter_id", "hour")
    same_hour_sum = coalesce(F.sum("actual_power").over(same_hour_window), lit(0.0))
    hourly_profile = (same_hour_sum + _PROFILE_PRIOR_DAYS * col("level")) / (
        count("*").over(same_hour_window) + _PROFILE_PRIOR_DAYS
    )
    lag_features = [
        lag(name).over(meter_window)
        for name in ("actual_power", "closing", "least", "habit")
    ]
    angle = col("hour") * (math.tau / 24)
    fourier_features = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    return (
        hourly_loads.withColumn("level", avg("actual_power").over(history_window))
        .withColumn("habit", hourly_profile)
        .withColumns(
            {
                "follows": lag("hour_start").over(meter_window) + hours_interval(1)
                == col("hour_start"),
                "previous_power": lag_features[0],
                "prior": _PRIOR_CLOSING * lag_features[1] + _PRIOR_HABIT * col("habit"),
                "inputs": array(*lag_features, "habit", "level", *fourier_features),
            }
        )
        .filter("follows")
        .select(
            "meter_id",
            "hour_start",
            "actual_power",
            "previous_power",
            "prior",
            "inputs",
        )
    )


def forecast_next_hour(readings: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on hours before ``training_cutoff`` and forecast each remaining hour whose previous hour has readings.

    The model predicts the residual of a fixed prior forecast. Less training data means more shrinkage to the prior.
    """
    examples = materialize(_build_hourly_examples(readings))
    is_before_cutoff = col("hour_start") < timestamp_ntz_literal(training_cutoff)
    residual = col("actual_power") - col("prior")
    train_df = examples.filter(
        is_before_cutoff & is_finite(residual) & forall("inputs", is_finite)
    )
    forecast = col("prior")
    if train_count := train_df.count():
        estimator = LinearRegression(
            regParam=_RIDGE_PENALTY + _PRIOR_HOURS / train_count, solver="normal"
        )
        model = estimator.fit(
            train_df.select(
                array_to_vector("inputs").alias("features"), residual.alias("label")
            )
        )
        weights = model.coefficients.toArray().tolist()
        correction = model.intercept + sum(
            weight * col("inputs")[index] for index, weight in enumerate(weights)
        )
        forecast += train_count / (train_count + _PRIOR_HOURS) * correction
    forecast = when(is_finite(forecast), forecast).otherwise(col("previous_power"))
    return (
        examples.filter(~is_before_cutoff)
        .withColumn("forecast_power", forecast)
        .drop("prior", "inputs")
    )
