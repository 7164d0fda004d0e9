"""Score streaming readings with pretrained models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterloom.jobs.prediction import PREDICTIONS_SCHEMA
from meterloom.models.model import VoltageModel
from meterloom.models.scoring import predict_wide
from meterloom.operators.cleaning import complete_readings
from meterloom.schema import DELIVERY_COLUMNS
from meterloom.sources.tables import read_appended_table
from meterloom.streaming.batches import build_stream_writer

NAME = "arrival_predictions"
SCHEMA = f"reading_id bigint, meter_id bigint, received_at timestamp_ntz, {PREDICTIONS_SCHEMA}"


def start(
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    *,
    models: Mapping[str, VoltageModel],
) -> StreamingQuery:
    """Append predictions to the output table; Spark's file sink commits each micro-batch exactly once."""
    predictions = predict_wide(
        complete_readings(readings, *DELIVERY_COLUMNS), models, *DELIVERY_COLUMNS
    )
    return (
        build_stream_writer(predictions, output_dir, NAME, every)
        .format("parquet")
        .start(f"{output_dir}/{NAME}")
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored predictions."""
    return read_appended_table(spark, f"{output_dir}/{NAME}", SCHEMA)
