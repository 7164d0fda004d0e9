"""Constant numeric arrays as column expressions, used as lookup tables in generated code."""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import from_json, lit


def short_array(values: Iterable[float]) -> Column:
    """Build an array literal of up to a few thousand doubles, avoiding the per-element JVM calls of ``lit``."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def long_array_subquery(spark: SparkSession, values: np.ndarray) -> Column:
    """Wrap an array of up to a few megabytes in a scalar subquery to keep it out of printed query plans."""
    return spark.createDataFrame(pa.table({"values": [values]})).scalar()
