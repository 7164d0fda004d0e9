"""Incrementally refit each meter's linear voltage model from 15 running moments instead of its full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from meterloom.models.linear import (
    MIN_TRAIN_ROWS,
    MODEL_COLUMNS,
    TERM_NAMES,
    TERMS_SCHEMA,
    with_least_squares,
)
from meterloom.operators.cleaning import complete_readings
from meterloom.operators.moments import moments
from meterloom.sources.layout import meter_partition
from meterloom.sources.snapshots import SnapshotTable
from meterloom.streaming.batches import start_upsert_stream

NAME = "meter_linear_models"


def _output_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema = f"meter_id bigint, reading_count bigint, {TERMS_SCHEMA}"
    return SnapshotTable(
        spark, f"{output_dir}/{NAME}", schema, ["meter_id"], meter_partition(spark)
    )


def start(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the refit stream. Coefficients are null until a meter has enough readings and a unique solution."""
    reading_count = col("moments.rows")
    is_valid_fit = (reading_count >= MIN_TRAIN_ROWS) & col("is_unique")
    coefficients = (
        when(is_valid_fit, col("terms")[index]).alias(name)
        for index, name in enumerate(TERM_NAMES)
    )
    meter_moments = (
        complete_readings(readings, "meter_id")
        .groupBy("meter_id")
        .agg(moments(MODEL_COLUMNS).alias("moments"))
    )
    models = with_least_squares(meter_moments).select(
        "meter_id", reading_count.alias("reading_count"), *coefficients
    )
    return start_upsert_stream(
        models,
        _output_table(readings.sparkSession, output_dir),
        output_dir,
        NAME,
        every,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored models, one row per meter."""
    return _output_table(spark, output_dir).read()
