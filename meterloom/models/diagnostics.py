"""Error analysis and uncertainty estimates for saved models."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate, batched
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterloom.functions import draws
from meterloom.models.model import VoltageModel
from meterloom.models.scoring import errors_by, evaluate, prediction_name, predict_wide
from meterloom.models.store import VERSIONS_AT_ONCE, SavedModel
from meterloom.operators.cleaning import complete_readings
from meterloom.operators.quantiles import quantiles
from meterloom.operators.ranking import top_n_per_meter
from meterloom.operators.sampling import split_train_test
from meterloom.schema import ACTIVE_POWER
from meterloom.session import cached, create_small_dataframe

BAND_WIDTH_KW = 0.5
LOWEST_BAND, HIGHEST_BAND = -1, 20

BOOTSTRAP_BUCKETS = 4096
_POISSON_CDF = list(accumulate(exp(-1) / factorial(count) for count in range(16)))


def _absolute_error(kind: str) -> Column:
    return F.abs(col(prediction_name(kind)) - col("actual_voltage"))


def rank_versions(
    readings: DataFrame, versions: Iterable[SavedModel], at_once: int = VERSIONS_AT_ONCE
) -> DataFrame:
    """Evaluate all model versions on the same readings and rank them by RMSE, breaking ties by newest first."""
    complete_df, metrics = complete_readings(readings), {}
    for batch in batched(versions, at_once):
        metrics |= evaluate(
            complete_df,
            {(version.model_id, version.kind): version.model for version in batch},
        )
    results = [
        (model_id, kind, errors)
        for (model_id, kind), errors in metrics.items()
        if errors.reading_count
    ]
    results.sort(key=lambda entry: (entry[2].rmse, -entry[0]))
    rows = [
        (model_id, kind, errors.reading_count, errors.rmse, errors.mae, errors.r2, rank)
        for rank, (model_id, kind, errors) in enumerate(results, start=1)
    ]
    schema = (
        "model_id bigint, model_kind string, reading_count bigint, "
        "rmse double, mae double, r2 double, rmse_rank int"
    )
    return create_small_dataframe(readings.sparkSession, rows, schema)


def errors_by_load_band(
    readings: DataFrame, models: Mapping[str, VoltageModel]
) -> DataFrame:
    """Compute each model's errors per 0.5 kW band, clamping negative and very high loads to the outer bands."""
    band = least(
        greatest(col(ACTIVE_POWER) / BAND_WIDTH_KW, lit(LOWEST_BAND)), lit(HIGHEST_BAND)
    )
    banded = complete_readings(readings).withColumn(
        "load_band", floor(band).cast("int")
    )
    return errors_by(banded, models, "load_band")


def worst_predictions(
    readings: DataFrame, models: Mapping[str, VoltageModel], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` readings per meter with the largest minimum absolute error across models."""
    scored = predict_wide(
        complete_readings(readings, "reading_id", "meter_id"),
        models,
        "reading_id",
        "meter_id",
    )
    min_error = array_min(array(*map(_absolute_error, models))).alias("least_error")
    errors_df = scored.select("meter_id", "reading_id", "actual_voltage", min_error)
    worst = top_n_per_meter(
        errors_df, desc("least_error"), top_n, rank="error_rank", source=readings
    )
    return worst.select(
        "meter_id", "error_rank", "reading_id", "actual_voltage", "least_error"
    )


def error_curve(readings: DataFrame, boosted_model: VoltageModel) -> DataFrame:
    """Compute a boosted model's errors after each boosting iteration."""
    stages = {
        num_trees: replace(boosted_model, trees=boosted_model.trees[:num_trees])
        for num_trees in range(1, len(boosted_model.trees) + 1)
    }
    metrics = evaluate(complete_readings(readings), stages)
    rows = [
        (num_trees, e.reading_count, e.rmse, e.mae)
        for num_trees, e in metrics.items()
        if e.reading_count
    ]
    return create_small_dataframe(
        readings.sparkSession,
        rows,
        "tree_count int, reading_count bigint, rmse double, mae double",
    )


def conformal_error_margins(
    readings: DataFrame,
    models: Mapping[str, VoltageModel],
    level: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Compute each model's split conformal prediction margin (the ``level`` quantile of absolute error on the
    training split) and its coverage on the test split."""
    held_out = col("held_out")
    scored = predict_wide(split_train_test(readings), models, "held_out")
    with cached(
        scored.select(held_out, *(_absolute_error(kind).alias(kind) for kind in models))
    ) as errors_df:
        calibration = errors_df.filter(~held_out).select(
            posexplode(array(*models)).alias("series", "value"), lit(1).alias("count")
        )
        error_quantiles = quantiles(calibration, [level])
        margins = {
            kind: error_quantiles[index].cuts[0] if error_quantiles else None
            for index, kind in enumerate(models)
        }
        covered = (
            when(held_out, (col(kind) <= lit(margin)).cast("int"))
            for kind, margin in margins.items()
        )
        calibration_count, test_count, *coverages = errors_df.agg(
            count_if(~held_out), count_if(held_out), *map(avg, covered)
        ).first()
    rows = [
        (kind, calibration_count, test_count, margins[kind], coverage)
        for kind, coverage in zip(models, coverages)
    ]
    schema = "model_kind string, calibration_rows bigint, test_rows bigint, half_width double, coverage double"
    return create_small_dataframe(readings.sparkSession, rows, schema)


def bootstrap_rmse(
    readings: DataFrame, models: Mapping[str, VoltageModel], num_resamples: int = 200
) -> DataFrame:
    """Compute each model's RMSE with a 95% bootstrap confidence interval.

    Each resample gives every reading a Poisson(1) weight. Readings are first randomly assigned to buckets
    that share a weight. This preserves the interval and makes the resampling cost independent of the
    number of readings (Chamandy et al., 2012).
    """
    complete_df = complete_readings(
        readings, draws.random_bucket("reading_id", BOOTSTRAP_BUCKETS).alias("lot")
    )
    buckets = (
        predict_wide(complete_df, models, "lot")
        .groupBy("lot")
        .agg(
            F.count("*").alias("size"),
            *(F.sum(_absolute_error(kind) ** 2).alias(kind) for kind in models)
        )
    )
    # Resample 0 gives every bucket a weight of 1, which yields the point estimate.
    is_original_sample = col("resample") == 0
    weight = col("times")
    poisson_weight = sum(
        (col("draw") >= threshold).cast("int") for threshold in _POISSON_CDF
    )
    size = F.sum(weight * col("size"))
    resampled = (
        buckets.withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("draw", draws.uniform("lot", "resample"))
        .withColumn("times", when(is_original_sample, 1).otherwise(poisson_weight))
        .groupBy("resample")
        .agg(
            size.alias("size"),
            *(sqrt(try_divide(F.sum(weight * col(k)), size)).alias(k) for k in models)
        )
    )
    intervals = (
        struct(
            lit(kind).alias("model_kind"),
            coalesce(F.max(when(is_original_sample, col("size"))), lit(0)).alias(
                "reading_count"
            ),
            F.max(when(is_original_sample, col(kind))).alias("rmse"),
            percentile(when(~is_original_sample, col(kind)), 0.025).alias("rmse_low"),
            percentile(when(~is_original_sample, col(kind)), 0.975).alias("rmse_high"),
        )
        for kind in models
    )
    return resampled.agg(array(*intervals).alias("intervals")).select(
        inline("intervals")
    )
