"""Voltage models as column expressions.

Expressing a tree model as nested CASE expressions generates methods too large for the JVM to compile. Instead,
the sum of its trees is precomputed for every cell of its threshold grid. A prediction then takes three binary
searches and a table lookup inside whole-stage code generation, regardless of the number of trees and models.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get

from meterloom.functions.constants import long_array_subquery, short_array
from meterloom.models.binning import BIN_COLUMNS, with_bins
from meterloom.models.model import VoltageModel, joint_thresholds
from meterloom.schema import FEATURES

# Lookup tables are sent to every task, so cap them at 16 MB: enough for about 60 tree models with default settings.
MAX_TABLE_ENTRIES = 2**21

type Predict = Callable[[Column], Column]


def prepare_scoring(
    readings: DataFrame, models: Sequence[VoltageModel]
) -> tuple[DataFrame, Predict]:
    """Prepare complete readings for scoring with one or more models.

    Returns the readings with helper columns, and a function that maps an index into ``models`` to that
    model's prediction column. The index may vary by row; a null index gives a null prediction.
    Falls back to an Arrow UDF if the models are too large for lookup tables.
    """
    edges = joint_thresholds(models)
    num_entries = sum(model.grid_size for model in models) + len(models) * sum(
        map(len, edges)
    )
    if num_entries > MAX_TABLE_ENTRIES:
        return readings, partial(_predict_in_batches, models)
    return with_bins(readings, edges), _build_lookup_predictor(readings, models, edges)


def _build_lookup_predictor(
    readings: DataFrame, models: Sequence[VoltageModel], edges: list[np.ndarray]
) -> Predict:
    grids = [model.grid for model in models]
    # All grids are flattened into one array. ``offsets`` holds an offset into it per model, feature and joint bin.
    offsets, grid_start = [], 0
    for model, grid in zip(models, grids):
        for feature, model_edges in enumerate(model.thresholds):
            model_bins = np.searchsorted(model_edges, np.append(edges[feature], np.inf))
            offsets.append(
                model_bins * (grid.strides[feature] // grid.itemsize)
                + (0 if feature else grid_start)
            )
        grid_start += grid.size
    *feature_starts, offsets_per_model = np.cumsum(
        [0, *(len(values) + 1 for values in edges)]
    ).tolist()

    offset_table = long_array_subquery(
        readings.sparkSession, np.concatenate(offsets).astype(np.int32)
    )
    tree_sums = long_array_subquery(
        readings.sparkSession, np.concatenate([grid.ravel() for grid in grids])
    )
    intercepts, *coefficients = map(
        short_array, zip(*(model.terms() for model in models))
    )

    def predict(place: Column) -> Column:
        prediction = get(intercepts, place)
        for values, feature in zip(coefficients, FEATURES):
            prediction += get(values, place) * col(feature)
        cell_index = sum(
            get(offset_table, place * offsets_per_model + feature_start + col(name))
            for feature_start, name in zip(feature_starts, BIN_COLUMNS)
        )
        return prediction + get(tree_sums, cell_index)

    return predict


def _predict_in_batches(models: Sequence[VoltageModel], place: Column) -> Column:
    @arrow_udf("double")
    def predict_batch(
        model_index: pa.Array, active: pa.Array, reactive: pa.Array, intensity: pa.Array
    ) -> pa.Array:
        features = [
            values.to_numpy(zero_copy_only=False)
            for values in (active, reactive, intensity)
        ]
        indices = model_index.fill_null(-1).to_numpy()
        predictions = np.zeros(len(model_index))
        for i in np.unique(indices[indices >= 0]):
            mask = indices == i
            predictions[mask] = models[i].predict([values[mask] for values in features])
        return pa.array(predictions, mask=indices < 0)

    return predict_batch(place, *FEATURES)
