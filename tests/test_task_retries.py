"""Check that retrying tasks that fail mid-partition neither drops nor duplicates rows."""

import sys

import pytest
from pyspark import TaskContext

from meterloom.plans import sql
from meterloom.plans.catalog import QUERIES
from meterloom.session import setting
from meterloom.sources import deliveries
from meterloom.sources.tables import meter_readings, read_files
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def flaky_readings(spark, odd_fleet, tmp_path):
    """Yield the `odd_fleet` readings, with partition 0 failing partway through on each task's first attempt."""
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (
                batch_index == 2
                and task_context.partitionId() == 0
                and task_context.attemptNumber() == 0
            ):
                failure_marker.touch()
                raise OSError("A failure made up for the test.")
            yield batch

    readings_df = meter_readings(spark, odd_fleet)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        yield readings_df.mapInArrow(fail_first_attempt, readings_df.schema)
    assert failure_marker.exists()


@pytest.mark.parametrize(
    "name",
    [
        "voltage_by_date_report",
        "feature_table",
        "fill_missing_with_zero",
        "export_readings_text",
        "merge_corrections",
        "refresh_daily_voltage",
        "sample_per_meter",
        "prediction_intervals",
    ],
)
def test_task_retries_do_not_change_query_results(
    spark, odd_fleet, flaky_readings, as_if_huge, monkeypatch, name
):
    query = QUERIES[name]
    monkeypatch.setattr(
        sys.modules[query.__module__], "meter_readings", lambda *_: flaky_readings
    )

    def fake_read_files(spark, table, *paths):
        return (
            flaky_readings
            if table == "meter_readings"
            else read_files(spark, table, *paths)
        )

    monkeypatch.setattr(deliveries, "read_files", fake_read_files)
    assert_same_rows(
        query(spark, odd_fleet), run_sql(odd_fleet, sql.load_statements()[name])[1]
    )
