"""Analytics job that builds and publishes three reports from raw exports."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators.cleaning import PREVIEW_ROWS, parse
from meterloom.operators.reports import (
    STACKED_SCHEMA,
    build_stacked_reports,
    unstack_reports,
)
from meterloom.schema import MEASURES
from meterloom.session import materialize, run_concurrently, create_small_dataframe
from meterloom.sources.exports import read_exports
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.publishing import replace_csv_file, replace_csv_folder
from meterloom.sources.tables import open_source


class PublishDirConflictError(ValueError):
    """Raised when the publish directory is not empty and is not owned by this job."""


def default_publish_dir(output_dir: str) -> str:
    """Return the default directory for single-file reports."""
    return f"{output_dir}/published"


def report_path(publish_dir: str, report_name: str) -> str:
    """Return the path of a report's published CSV file."""
    return f"{publish_dir}/{report_name}_final.csv"


def publish_reports(
    reports: dict[str, DataFrame], output_dir: str, publish_dir: str | None = None
) -> None:
    """Overwrite each report's CSV directory in ``output_dir`` and its single CSV file in ``publish_dir``.

    Each report is written twice, so it should be materialized first. Other files in these directories are untouched.
    """
    publish_dir = publish_dir or default_publish_dir(output_dir)
    write_tasks = {}
    for name, report_df in reports.items():
        write_tasks[name, "folder"] = partial(
            replace_csv_folder, report_df, output_dir, name
        )
        write_tasks[name, "file"] = partial(
            replace_csv_file, report_df, report_path(publish_dir, name)
        )
    run_concurrently(next(iter(reports.values())).sparkSession, write_tasks)


def analyse(
    readings: DataFrame, output_dir: str, publish_dir: str | None = None
) -> DataFrame:
    """Compute the three reports in one scan of ``readings``, publish them, and return them stacked.

    Afterwards the publish folder holds these three files only. Anything else in it is not deleted, but set aside in
    the folder ``<publish_dir>_earlier``.
    """
    fs, publish_dir = HadoopFileSystem(readings.sparkSession), (
        publish_dir or default_publish_dir(output_dir)
    ).rstrip("/")
    _claim_publish_dir(fs, publish_dir, output_dir)
    stacked_df = materialize(build_stacked_reports(readings))
    reports = unstack_reports(stacked_df)
    publish_reports(reports, output_dir, publish_dir)
    existing_paths = {f"{publish_dir}/{name}" for name in fs.names(publish_dir)}
    fs.set_aside(
        existing_paths - {report_path(publish_dir, name) for name in reports},
        f"{publish_dir}_earlier",
    )
    return stacked_df


def _claim_publish_dir(fs: HadoopFileSystem, publish_dir: str, output_dir: str) -> None:
    """Verify or record ownership of the publish directory. A non-default directory must be empty on first use."""
    qualified_dir = fs.qualified(publish_dir)
    marker_path = f"{output_dir}/publish_folders/{hashlib.sha256(qualified_dir.encode()).hexdigest()}"
    if qualified_dir == fs.qualified(default_publish_dir(output_dir)) or fs.exists(
        marker_path
    ):
        return
    if fs.names(publish_dir):
        raise PublishDirConflictError(
            f"{publish_dir} holds files of others; name an empty or new folder to publish in."
        )
    fs.write_text(marker_path, qualified_dir)


def run(
    spark: SparkSession, source: str, output_dir: str, publish_dir: str | None = None
) -> DataFrame:
    """Preview the parsed exports at ``source``, then publish their reports.

    If the source is missing or empty, log an error and return an empty DataFrame without writing anything.
    """
    readings = open_source(spark, source, read_exports)
    if readings is None:
        return create_small_dataframe(spark, [], STACKED_SCHEMA)
    parse(readings, "reading_date", "reading_time", optional=MEASURES).show(
        PREVIEW_ROWS
    )
    return analyse(readings, output_dir, publish_dir)
