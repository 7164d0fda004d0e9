"""Feature analysis: partial dependence, permutation importance and drift."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    nth_value,
    posexplode,
    trunc,
    when,
)

from meterloom.functions import draws, errors
from meterloom.functions.constants import short_array
from meterloom.models.binning import BIN_COLUMNS, with_bins
from meterloom.models.linear import MODEL_COLUMNS
from meterloom.models.model import VoltageModel, joint_thresholds
from meterloom.models.scoring import model_kind_from_index, predict_long
from meterloom.operators.cleaning import complete_readings
from meterloom.operators.quantiles import equal_shares, quantiles, value_counts
from meterloom.schema import FEATURES, VOLTAGE
from meterloom.session import cached, materialize, create_small_dataframe

DECILE_BINS = 10
READINGS_PER_PERMUTATION_GROUP = 64

_UNCHANGED = -1


def _with_changed_feature(df: DataFrame, value: Column) -> DataFrame:
    """Replace the feature indexed by the ``changed`` column with ``value``."""
    return df.withColumns(
        {
            name: when(col("changed") == index, value).otherwise(col(name))
            for index, name in enumerate(FEATURES)
        }
    )


def _changed_feature_name() -> Column:
    return lit(list(FEATURES))[col("changed")].alias("feature_name")


def partial_dependence(
    readings: DataFrame, models: Mapping[str, VoltageModel]
) -> DataFrame:
    """Compute each model's mean prediction with one feature at a time fixed at each of its deciles.

    Every model is linear between the trees' split thresholds, so each cell is scored once at its mean feature
    values and weighted by its reading count.
    """
    complete_df = complete_readings(readings)
    with cached(value_counts(complete_df, FEATURES)) as counts:
        deciles = quantiles(counts, equal_shares(DECILE_BINS))
    cut_points = array(
        *(short_array(deciles[feature].cuts if deciles else []) for feature in FEATURES)
    )
    # Clamp each mean so floating-point rounding cannot move it into an adjacent bin.
    means = (
        least(greatest(avg(name), F.min(name)), F.max(name)).alias(name)
        for name in FEATURES
    )
    grid = (
        with_bins(complete_df, joint_thresholds(models.values()))
        .groupBy(*BIN_COLUMNS)
        .agg(F.count("*").alias("readings"), *means)
        .select("readings", *FEATURES, posexplode(cut_points).alias("changed", "cuts"))
        .select(
            "readings",
            *FEATURES,
            "changed",
            posexplode("cuts").alias("cut", "feature_value"),
        )
    )
    mean_prediction = F.sum(col("prediction") * col("readings")) / F.sum("readings")
    decile = (col("cut") + 1).alias("decile")
    return (
        predict_long(
            _with_changed_feature(grid, col("feature_value")), list(models.values())
        )
        .groupBy("place", "changed", "cut", "feature_value")
        .agg(mean_prediction.alias("avg_prediction"))
        .select(
            model_kind_from_index(models),
            _changed_feature_name(),
            decile,
            "feature_value",
            "avg_prediction",
        )
    )


def permutation_importance(
    readings: DataFrame, models: Mapping[str, VoltageModel]
) -> DataFrame:
    """Compute the increase in each model's RMSE when one feature at a time is randomly permuted.

    Readings are randomly assigned to small groups, and feature values are cyclically shifted within each group.
    This permutes the whole input with one evenly distributed shuffle and no global sort.
    """
    num_groups = max(math.ceil(readings.count() / READINGS_PER_PERMUTATION_GROUP), 1)
    window = Window.partitionBy(draws.random_bucket("reading_id", num_groups)).orderBy(
        F.hash("reading_id"), "reading_id"
    )
    permuted_features = array(
        *(
            coalesce(lead(name).over(window), nth_value(name, 1).over(window))
            for name in FEATURES
        )
    )
    variants = (
        complete_readings(readings, "reading_id")
        .withColumn("donor", permuted_features)
        .withColumn("changed", explode(lit([_UNCHANGED, *range(len(FEATURES))])))
    )
    is_baseline = col("changed") == _UNCHANGED
    base_rmse = F.max(when(is_baseline, col("shuffled_rmse"))).over(
        Window.partitionBy("place")
    )
    # Ensure every model and feature pair gets a row, with null metrics if the input is empty.
    model_feature_pairs = create_small_dataframe(
        readings.sparkSession,
        [
            (model_index, feature_index)
            for model_index in range(len(models))
            for feature_index in range(len(FEATURES))
        ],
        "place int, changed int",
    )
    return (
        predict_long(
            _with_changed_feature(variants, get("donor", "changed")),
            list(models.values()),
        )
        .groupBy("place", "changed")
        .agg(errors.rmse(col("prediction") - col(VOLTAGE)).alias("shuffled_rmse"))
        .withColumn("base_rmse", base_rmse)
        .join(model_feature_pairs, ["place", "changed"], "right")
        .select(
            model_kind_from_index(models),
            _changed_feature_name(),
            "base_rmse",
            "shuffled_rmse",
        )
        .withColumn("importance", col("shuffled_rmse") - col("base_rmse"))
    )


def drift_by_month(readings: DataFrame) -> DataFrame:
    """Compute the monthly population stability index (PSI) of the features and voltage against the full history.

    Values are binned by the exact deciles of the full history. Add-one smoothing keeps the PSI finite for empty bins.
    """
    dated = complete_readings(readings, required=["reading_day"])
    dated = dated.withColumn("reading_month", trunc("reading_day", "month"))
    counts = materialize(value_counts(dated, MODEL_COLUMNS, by=["reading_month"]))
    deciles = quantiles(counts, equal_shares(DECILE_BINS))
    cut_points = create_small_dataframe(
        readings.sparkSession,
        [
            (measure, measure_deciles.cuts)
            for measure, measure_deciles in deciles.items()
        ],
        "series string, cuts array<double>",
    )
    bin_index = sum(
        (col("cuts")[index] < col("value")).cast("int")
        for index in range(DECILE_BINS - 1)
    )
    bin_counts = {
        f"bin_{index}": when(col("bin") == index, col("count")).otherwise(0)
        for index in range(DECILE_BINS)
    }
    monthly_counts = (
        counts.join(broadcast(cut_points), "series")
        .withColumn("bin", bin_index)
        .groupBy("reading_month", col("series").alias("measure_name"))
        .agg(
            F.sum("count").alias("reading_count"),
            *(F.sum(count).alias(name) for name, count in bin_counts.items()),
        )
    )
    history_window = Window.partitionBy("measure_name")

    def compute_psi_term(bin_column: str) -> Column:
        month_share = (col(bin_column) + 1) / (col("reading_count") + DECILE_BINS)
        baseline_share = (F.sum(bin_column).over(history_window) + 1) / (
            F.sum("reading_count").over(history_window) + DECILE_BINS
        )
        return (month_share - baseline_share) * log(month_share / baseline_share)

    return monthly_counts.select(
        "reading_month",
        "measure_name",
        "reading_count",
        sum(map(compute_psi_term, bin_counts)).alias("drift_index"),
    )
