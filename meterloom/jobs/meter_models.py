"""Training and scoring jobs for per-meter models across the whole fleet."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import per_meter
from meterloom.models.store import MissingModelError
from meterloom.operators.sampling import sample_per_meter, split_train_test
from meterloom.session import cached, materialize
from meterloom.sources.snapshots import SnapshotTable
from meterloom.sources.tables import replace_table


def models_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the models table, with one row per meter and model kind."""
    key_columns = ["meter_id", "model_kind"]
    return SnapshotTable(
        spark, f"{output_dir}/meter_models", per_meter.METER_MODELS_SCHEMA, key_columns
    )


def train(readings: DataFrame, output_dir: str) -> DataFrame:
    """Fit and atomically replace all per-meter models, and return each meter's dataset sizes and test errors."""
    table = models_table(readings.sparkSession, output_dir)
    with cached(split_train_test(readings, "meter_id", "reading_id")) as split_df:
        meter_stats = materialize(per_meter.describe_meters(split_df))
        table.replace(per_meter.fit_meters(split_df, meter_stats))
    return per_meter.meter_errors(meter_stats, table.read())


def score(readings: DataFrame, output_dir: str) -> DataFrame:
    """Score each meter's sample with its stored models and overwrite the predictions table."""
    table = models_table(readings.sparkSession, output_dir)
    if not table.exists():
        raise MissingModelError(
            f"No models per meter are stored in {output_dir}; train first."
        )
    predictions = per_meter.score_samples(sample_per_meter(readings), table.read())
    return replace_table(predictions, output_dir, "meter_predictions")
