"""Batch scoring job that writes the saved models' predictions for a sample of readings to a single CSV file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import spark_ml
from meterloom.models.model import MODEL_KINDS, VoltageModel
from meterloom.models.scoring import match_on_voltage, prediction_name, predict_wide
from meterloom.models.store import ModelStore
from meterloom.operators.sampling import SAMPLE_SIZE, sample_complete
from meterloom.session import materialize
from meterloom.sources.exports import read_exports
from meterloom.sources.publishing import replace_csv_file

PREDICTIONS_SCHEMA = "actual_voltage double, " + ", ".join(
    f"{prediction_name(k)} double" for k in MODEL_KINDS
)


def predictions_path(output_dir: str) -> str:
    """Return the path of the predictions CSV file."""
    return f"{output_dir}/voltage_predictions.csv"


def load_models(spark: SparkSession, path: str) -> dict[str, VoltageModel]:
    """Load the three models at ``path``: Spark ML models if present, otherwise the latest in the model store."""
    if spark_ml.saved_kinds(spark, path):
        return {
            kind: spark_ml.to_voltage_model(model)
            for kind, model in spark_ml.load(spark, path).items()
        }
    return ModelStore(spark, path).newest()


def scored_sample(
    readings: DataFrame,
    key: str,
    models: Mapping[str, VoltageModel],
    *passthrough_cols: str,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample about ``size`` readings by ``key`` and return ``passthrough_cols``, actual voltage and predictions."""
    # Rebalance the small sample to avoid writing an empty file for every scan task.
    sample_df = sample_complete(readings, key, size, *passthrough_cols).hint(
        "rebalance"
    )
    return materialize(predict_wide(sample_df, models, *passthrough_cols))


def score_sample(
    readings: DataFrame,
    key: str,
    models: Mapping[str, VoltageModel],
    output_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    matched_on_voltage: bool = False,
) -> DataFrame:
    """Sample about ``size`` readings by ``key``, score them with ``models`` and overwrite the CSV file.

    Each row contains the three predictions for one reading. With ``matched_on_voltage``, each row instead contains
    one combination of predictions from sampled readings with the same voltage.
    """
    predictions = scored_sample(readings, key, models, size=size)
    result = (
        materialize(match_on_voltage(predictions))
        if matched_on_voltage
        else predictions
    )
    replace_csv_file(
        result, predictions_path(output_dir), is_ordered=matched_on_voltage
    )
    return result


def run(
    spark: SparkSession,
    source: str,
    models: str,
    output_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    matched_on_voltage: bool = False,
) -> DataFrame:
    """Score a sample of the raw exports at ``source`` with the models saved at ``models``."""
    loaded_models = load_models(spark, models)
    lines = read_exports(spark, source)
    return score_sample(
        lines,
        "line_text",
        loaded_models,
        output_dir,
        size=size,
        matched_on_voltage=matched_on_voltage,
    )
