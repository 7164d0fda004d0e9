"""Scheduled analytics, training and scoring jobs, both fleet-wide and per meter."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs import analytics, meter_models, prediction, refresh, training
from meterloom.operators.reports import build_stacked_reports
from meterloom.session import resolve_output_dir
from meterloom.sources.tables import meter_readings, replace_table, table_path


def analytics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish power by time, voltage by date and the circuit means from the export lines."""
    return analytics.run(
        spark,
        table_path(data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    )


def training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the three voltage models on the export lines, and report their held-out errors."""
    return training.run(
        spark,
        table_path(data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    )


def prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the saved models' predictions, side by side, for a sample of about 500 export lines."""
    source_path = table_path(data_dir, "export_lines")
    models_path = table_path(data_dir, "saved_models")
    return prediction.run(
        spark, source_path, models_path, resolve_output_dir(spark, output_dir)
    )


def prediction_job_value_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three prediction sets for the ``prediction_job`` sample, joined on the measured voltage."""
    source_path = table_path(data_dir, "export_lines")
    models_path = table_path(data_dir, "saved_models")
    return prediction.run(
        spark,
        source_path,
        models_path,
        resolve_output_dir(spark, output_dir),
        matched_on_voltage=True,
    )


def refresh_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run analytics, training and scoring as one restartable cycle, and summarize the published outputs."""
    source_path = table_path(data_dir, "meter_readings")
    return refresh.run(
        spark, source_path, resolve_output_dir(spark, output_dir), retry_delay=0
    )


def analytics_per_meter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three standard reports for each meter, partitioned by report."""
    reports = build_stacked_reports(meter_readings(spark, data_dir), by=["meter_id"])
    return replace_table(
        reports,
        resolve_output_dir(spark, output_dir),
        "meter_reports",
        partition_by=["report"],
    )


def training_per_meter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save three voltage models per meter, and report their held-out errors."""
    return meter_models.train(
        meter_readings(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def prediction_per_meter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score 500 readings per meter with that meter's models, training them first if none are stored."""
    readings = meter_readings(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if not meter_models.models_table(spark, output_path).exists():
        meter_models.train(readings, output_path)
    return meter_models.score(readings, output_path)
