"""Placing readings in the cells that trees can tell apart.

A tree splits only at bin edges, so it treats all readings between them alike. Three features of 32 bins make
at most 32,768 cells, and both training and scoring work on those instead of on single readings.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from meterloom.schema import FEATURES

BIN_COLUMNS = tuple(f"{feature}_bin" for feature in FEATURES)


def with_bins(complete: DataFrame, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Add each feature's bin: how many of its finite, strictly rising ``edges`` lie below the value."""
    binned = complete
    bins = dict.fromkeys(BIN_COLUMNS, lit(0))
    for name, feature, feature_edges in zip(BIN_COLUMNS, FEATURES, edges, strict=True):
        # A bucket includes its lower end, whereas a tree sends a value on the edge to the left.
        splits = sorted(
            {
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in feature_edges),
                math.inf,
            }
        )
        if len(splits) > 2:
            binned = Bucketizer(
                splits=splits, inputCol=feature, outputCol=name
            ).transform(binned)
            bins[name] = col(name).cast("int")
    return binned.withColumns(bins)


def with_per_row_bins(
    complete: DataFrame, edges: Sequence[Column], most_edges: int
) -> DataFrame:
    """Like ``with_bins``, for arrays of up to ``most_edges`` edges that differ from row to row.

    The binary search is unrolled into a projection per step, which keeps it in generated code.
    """
    binned = complete.withColumns(dict.fromkeys(BIN_COLUMNS, lit(0)))
    for power in reversed(range(most_edges.bit_length())):
        step, advanced = 2**power, {}
        for name, feature, feature_edges in zip(
            BIN_COLUMNS, FEATURES, edges, strict=True
        ):
            is_above = get(feature_edges, col(name) + (step - 1)) < col(feature)
            advanced[name] = col(name) + when(is_above, step).otherwise(0)
        binned = binned.withColumns(advanced)
    return binned
