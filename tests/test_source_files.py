"""Test archiving, ingestion and the full refresh cycle against semicolon-delimited files on disk."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import lit

from meterloom.cli import main
from meterloom.jobs import archive, refresh
from meterloom.plans import loading
from meterloom.schema import HEADER
from meterloom.session import setting
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.tables import read_table
from tests import support
from tests.support import assert_same_rows, make_household_readings
from tests.test_scheduled_jobs import as_line, write_export_file


@pytest.fixture
def inbox(tmp_path) -> Path:
    (input_dir := tmp_path / "inbox").mkdir()
    return input_dir


def test_each_file_is_archived_verbatim_exactly_once(spark, inbox, tmp_path):
    archive_path = str(tmp_path / "export_lines.parquet")
    (inbox / "1.txt").write_bytes('\ufeff\ufeffa\r\n\r\n "é"; \r\n'.encode())
    archive.run(spark, str(inbox), archive_path)
    (inbox / "2.txt").write_bytes("\n\ufeffb\rc\nlast".encode())
    os.utime(inbox / "2.txt", (0, 0))

    for _ in range(2):
        archive.run(spark, str(inbox), archive_path)

    expected = [
        (1, 1, "\ufeffa"),
        (1, 2, ""),
        (1, 3, ' "é"; '),
        (2, 1, ""),
        (2, 2, "\ufeffb\rc"),
        (2, 3, "last"),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "export_lines"), expected)


def test_line_numbers_are_sequential_across_input_splits(spark, inbox, out):
    (inbox / "7.txt").write_bytes(
        b"".join(b"%d\r\n" % line_no for line_no in range(1, 3001))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1001"):
        result_df = archive.run(spark, str(inbox), out)
    assert_same_rows(
        result_df, [(7, line_no, str(line_no)) for line_no in range(1, 3001)]
    )


def count_completed_tasks(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.fixture
def small_files(spark, inbox) -> Iterator[range]:
    """Write many one-line files whose contents would fit in one 4 MB input partition, and yield their IDs."""
    file_ids = range(40 * spark.sparkContext.defaultParallelism)
    for file_id in file_ids:
        (inbox / f"{file_id}.txt").write_text(f"{file_id}\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        yield file_ids


def test_archive_processes_multiple_small_files_per_task(
    spark, inbox, out, small_files
):
    assert (
        count_completed_tasks(spark, lambda: archive.run(spark, str(inbox), out))
        < len(small_files) / 2
    )
    assert_same_rows(
        archive.read(spark, out),
        [(file_id, 1, str(file_id)) for file_id in small_files],
    )


def test_refresh_lists_and_reads_multiple_small_files_per_task(
    spark, inbox, out, small_files
):
    assert (
        0
        < count_completed_tasks(
            spark, lambda: refresh.run_on_files(spark, str(inbox), out)
        )
        < len(small_files) / 2
    )


def test_interrupted_run_leaves_no_partial_archive(spark, inbox, out, monkeypatch):
    (inbox / "1.txt").write_text("a\nb\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", lambda *_, **__: 1 / 0)
        archive.run(spark, str(inbox), out)
    assert archive.read(spark, out).isEmpty()
    assert archive.run(spark, str(inbox), out).count() == 2


@pytest.mark.parametrize("job", [archive.run, refresh.run_on_files])
def test_missing_or_empty_source_dir_produces_no_output(spark, inbox, out, caplog, job):
    assert (
        job(spark, str(inbox / "absent"), out).isEmpty()
        and job(spark, str(inbox), out).isEmpty()
    )
    assert "is missing" in caplog.text and not Path(out).exists()


def test_exported_readings_can_be_archived_and_ingested(spark, tmp_path, out):
    rows = make_household_readings(50)
    loading.export_readings_text(
        spark, support.write_tables(tmp_path, parts=2, meter_readings=rows), out
    )
    main(["archive", "--source", f"{out}/export", "--archive", f"{out}/archive"])
    files_df = archive.read(spark, f"{out}/archive").select(
        "file_id", lit(1).cast("bigint").alias("meter_id")
    )
    files_df.distinct().write.parquet(f"{out}/announced")

    main(
        [
            "ingest",
            "--archive",
            f"{out}/archive",
            "--announcements",
            f"{out}/announced",
            "--output",
            out,
        ]
    )

    ingested_df = spark.read.parquet(f"{out}/lines").select(
        "outcome", "meter_id", "voltage"
    )
    assert_same_rows(
        ingested_df, [("accepted", 1, float(row["voltage"])) for row in rows]
    )


def test_refresh_reads_exports_and_picks_up_backdated_files_on_rerun(
    spark, tmp_path, out
):
    initial_rows = make_household_readings(300)
    late_rows = make_household_readings(500, seed=2)
    loading.export_readings_text(
        spark,
        support.write_tables(tmp_path, parts=2, meter_readings=initial_rows),
        str(tmp_path),
    )
    source_dir = tmp_path / "export"
    refresh.run_on_files(spark, str(source_dir), out, retry_delay=0)
    Path(out, "published", "last_year.csv").write_text(HEADER)
    os.utime(write_export_file(source_dir, map(as_line, late_rows)), (0, 0))

    results = {
        row[:2]: row[2:]
        for row in refresh.run_on_files(
            spark, str(source_dir), out, retry_delay=0
        ).collect()
    }

    rows = initial_rows + late_rows
    train, test = (
        [row for row in rows if support.is_held_out(as_line(row)) == is_test]
        for is_test in (False, True)
    )
    sample = [
        row for row in rows if support.hash_key(as_line(row)) / 2**32 < 500 / len(rows)
    ]
    coefs, (features, voltages) = support.numpy_fit(
        *support.to_feature_label_arrays(train)
    ), support.to_feature_label_arrays(rows)
    assert len(results) == 500 + 1 + 3 + 3 + len(sample)
    assert results["power_by_hour", "12:00:00"] == (
        pytest.approx(features[[0, 300], 0].mean()),
        None,
        None,
    )
    assert results["avg_voltage_by_day", "5/3/2023"][0] == pytest.approx(
        voltages.mean()
    )
    assert results["submetering_stats", "3"][0] == 17
    lr_rmse, *tree_rmses = results["model_results", "rmse"]
    assert max(tree_rmses) < lr_rmse == pytest.approx(support.linear_rmse(train, test))
    predictions = [results["voltage_predictions", as_line(row)][0] for row in sample]
    assert predictions == pytest.approx(
        coefs[0] + support.to_feature_label_arrays(sample)[0] @ coefs[1:]
    )
    assert len(list(Path(out, "published").glob("[!.]*"))) == 3
    assert GBTRegressionModel.load(f"{out}/gbt_model").getNumTrees == 20
