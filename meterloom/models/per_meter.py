"""Fit three voltage models for every meter in a fleet, using only that meter's readings.

A meter's raw readings are never shuffled to a single task. One aggregation computes each meter's linear model and
bin edges, a second reduces its training and test readings to histogram cells, and only those cells go to Python.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, percentile_approx, var_pop, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.functions.draws import SEED
from meterloom.models.binning import BIN_COLUMNS, with_per_row_bins
from meterloom.models.cell_trees import Cells, fit_boosted_trees, fit_random_forest
from meterloom.models.linear import MIN_TRAIN_ROWS, MODEL_COLUMNS, with_least_squares
from meterloom.models.model import BINS, MODEL_KINDS, PARAMETER_SCHEMA, Node
from meterloom.models.scoring import prediction_name
from meterloom.operators.lookup import lookup_join
from meterloom.operators.moments import moments
from meterloom.schema import FEATURES, VOLTAGE
from meterloom.session import SHUFFLE_PARTITIONS_CONF

MIN_TEST_ROWS = 10

METER_MODELS_SCHEMA = (
    f"meter_id bigint, model_kind string, test_rmse double, {PARAMETER_SCHEMA}"
)

_EDGE_COLUMNS = tuple(f"{feature}_edges" for feature in FEATURES)
_EDGE_ACCURACY = 500


def describe_meters(split_df: DataFrame) -> DataFrame:
    """Compute each meter's train and test row counts, plus linear terms and bin edges from its training set."""
    held_out = col("held_out")
    train_values = split_df.select(
        "meter_id", held_out, *(when(~held_out, col(c)).alias(c) for c in MODEL_COLUMNS)
    )
    quantiles = [i / BINS for i in range(1, BINS)]
    edges = (
        percentile_approx(f, quantiles, _EDGE_ACCURACY).alias(name)
        for f, name in zip(FEATURES, _EDGE_COLUMNS)
    )
    meter_stats = train_values.groupBy("meter_id").agg(
        count_if(~held_out).alias("train_rows"),
        count_if(held_out).alias("test_rows"),
        moments(MODEL_COLUMNS).alias("moments"),
        *edges,
    )
    return with_least_squares(meter_stats).drop("moments", "is_unique")


def fit_meters(split_df: DataFrame, meter_stats: DataFrame) -> DataFrame:
    """Fit models for the meters in ``meter_stats`` with enough readings. Return one row per model, with test RMSE."""
    eligible_df = meter_stats.where(
        (col("train_rows") >= MIN_TRAIN_ROWS) & (col("test_rows") >= MIN_TEST_ROWS)
    )
    readings = lookup_join(
        split_df,
        eligible_df,
        ["meter_id"],
        spread_by="reading_id",
        how="inner",
        key_rows="train_rows",
        row_bytes=1024,
    )
    held_out = col("held_out")
    voltage = col(VOLTAGE)
    terms = col("terms")
    linear_pred = terms[0] + sum(
        terms[i] * col(feature) for i, feature in enumerate(FEATURES, start=1)
    )
    cells = (
        with_per_row_bins(readings, [col(name) for name in _EDGE_COLUMNS], BINS - 1)
        .groupBy("meter_id", *BIN_COLUMNS)
        .agg(
            count_if(~held_out).alias("train_count"),
            avg(when(~held_out, voltage)).alias("train_mean"),
            count_if(held_out).alias("test_count"),
            avg(when(held_out, voltage)).alias("test_mean"),
            var_pop(when(held_out, voltage)).alias("test_variance"),
            avg(when(held_out, (linear_pred - voltage) ** 2)).alias("linear_mse"),
        )
        .fillna(0.0)
    )
    schema = StructType.fromDDL(METER_MODELS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_meter(meter: pa.Table, meter_cells: pa.Table) -> pa.Table:
        return _fit_meter_models(meter.to_pylist()[0], meter_cells).cast(arrow_schema)

    return (
        _group_by_meter(eligible_df)
        .cogroup(_group_by_meter(cells))
        .applyInArrow(fit_meter, schema)
    )


def _group_by_meter(df: DataFrame) -> GroupedData:
    """Group by meter with a fixed partition count, so Spark does not coalesce these small but expensive partitions."""
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    # Re-alias the columns so that two DataFrames with shared lineage can be cogrouped.
    return (
        df.toDF(*df.columns).repartition(num_partitions, "meter_id").groupBy("meter_id")
    )


def _fit_meter_models(meter: dict, meter_cells: pa.Table) -> pa.Table:
    """Fit one meter's models from its statistics and cells, returning ``METER_MODELS_SCHEMA`` rows."""
    meter_cells = meter_cells.sort_by([(name, "ascending") for name in BIN_COLUMNS])
    columns = {name: meter_cells[name].to_numpy() for name in meter_cells.column_names}
    edges = np.array([meter[name] for name in _EDGE_COLUMNS])
    bins = np.array([columns[name] for name in BIN_COLUMNS])
    cells = Cells(edges, bins, columns["train_count"], columns["train_mean"])
    forest = fit_random_forest(cells, np.random.default_rng(SEED))
    boosted = fit_boosted_trees(cells)
    # Tree predictions are constant within a cell, so its test mean and variance give the exact MSE.
    tree_mse = (
        (fit.predictions - columns["test_mean"]) ** 2 + columns["test_variance"]
        for fit in (forest, boosted)
    )
    mse = np.average(
        [columns["linear_mse"], *tree_mse], axis=1, weights=columns["test_count"]
    )
    intercept, *coefficients = meter["terms"]
    trees = [forest.trees[:0], forest.trees, boosted.trees]
    return pa.table(
        {
            "meter_id": [meter["meter_id"]] * len(MODEL_KINDS),
            "model_kind": MODEL_KINDS,
            "test_rmse": np.sqrt(mse),
            "intercept": [intercept, forest.intercept, boosted.intercept],
            "coefficients": [coefficients, [], []],
            "trees": pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, trees)]), pa.concat_arrays(trees)
            ),
        }
    )


def meter_errors(meter_stats: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per meter in ``meter_stats`` with each model's test RMSE, or null if none was fitted."""
    errors = models.groupBy("meter_id").agg(
        *(
            F.max(when(col("model_kind") == k, col("test_rmse"))).alias(f"rmse_{k}")
            for k in MODEL_KINDS
        )
    )
    return meter_stats.select("meter_id", "train_rows", "test_rows").join(
        errors, "meter_id", "left"
    )


def score_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Score each meter's bounded sample with its own models. Predictions are null for meters without models."""
    prediction_fields = ", ".join(
        f"{prediction_name(kind)} double" for kind in MODEL_KINDS
    )

    def score_meter(sample: pa.Table, meter_models: pa.Table) -> pa.Table:
        features = np.array([sample[feature].to_numpy() for feature in FEATURES])
        columns = {
            prediction_name(kind): pa.nulls(len(sample), pa.float64())
            for kind in MODEL_KINDS
        }
        for i, kind in enumerate(meter_models["model_kind"].to_pylist()):
            intercept, coefficients = (
                meter_models[name][i].as_py() for name in ("intercept", "coefficients")
            )
            linear_pred = (
                intercept + np.array(coefficients) @ features[: len(coefficients)]
            )
            columns[prediction_name(kind)] = linear_pred + _sum_of_trees(
                meter_models["trees"][i].values, features
            )
        ids = {name: sample[name] for name in ("reading_id", "meter_id")}
        return pa.table({**ids, "actual_voltage": sample[VOLTAGE], **columns})

    schema = f"reading_id bigint, meter_id bigint, actual_voltage double, {prediction_fields}"
    return (
        _group_by_meter(samples)
        .cogroup(_group_by_meter(models))
        .applyInArrow(score_meter, schema)
    )


def _sum_of_trees(trees: pa.StructArray, features: np.ndarray) -> np.ndarray:
    """Sum the weighted tree predictions using a vectorised, level-by-level traversal of the stored node arrays."""
    nodes = trees.field("nodes").flatten()
    sizes = trees.field("nodes").value_lengths().to_numpy()
    feature, threshold, left, right, leaf_value = (
        nodes.field(name).fill_null(-1).to_numpy() for name in Node._fields
    )
    roots = (np.cumsum(sizes) - sizes)[:, None]
    row_indices = np.arange(features.shape[1])
    current = np.repeat(roots, len(row_indices), axis=1)
    while (is_split := feature[current] >= 0).any():
        child = np.where(
            features[feature[current], row_indices] <= threshold[current],
            left[current],
            right[current],
        )
        current = np.where(is_split, roots + child, current)
    return trees.field("weight").to_numpy() @ leaf_value[current]
