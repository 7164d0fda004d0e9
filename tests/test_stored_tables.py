"""Test failure recovery, idempotency and partition rewrites for tables that are updated in place."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterloom.jobs import corrections, daily_voltage, ingest
from meterloom.operators import versions
from meterloom.operators.cleaning import parse
from meterloom.operators.export_lines import TYPED_COLUMNS
from meterloom.plans import loading, preparation, sql
from meterloom.schema import HEADER
from meterloom.session import setting, create_small_dataframe
from meterloom.sources import snapshots
from meterloom.sources.exports import read_exports
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.layout import METER_BUCKETS_CONF
from meterloom.sources.snapshots import SnapshotTable, find_unreferenced_paths
from meterloom.sources.tables import meter_readings, read_table
from tests.support import (
    START,
    assert_same_rows,
    make_correction,
    deliver_file,
    make_dataframe,
    make_reading,
    run_sql,
    write_tables,
)

SCHEMA = "key int, amount bigint"
NEXT_MONTH = START + timedelta(days=31)


def make_counter_table(spark, path) -> SnapshotTable:
    return SnapshotTable(spark, path, SCHEMA, ["key"], partition=col("key") % 2)


def add(spark, table, rows, batch=None):
    table.merge(
        create_small_dataframe(spark, rows, SCHEMA),
        [F.sum("amount").alias("amount")],
        batch,
    )


def inject_commit_failure(monkeypatch, allowed=0):
    original_write_text = HadoopFileSystem.write_text
    remaining_writes = iter(range(allowed))

    def write_or_fail(*args, **kwargs):
        if next(remaining_writes, None) is None:
            raise InterruptedError
        original_write_text(*args, **kwargs)

    monkeypatch.setattr(HadoopFileSystem, "write_text", write_or_fail)


def list_data_files(output_dir) -> set[Path]:
    return set(Path(output_dir).glob("**/data/**/*.parquet"))


def test_merge_preserves_unaffected_partitions_and_skips_committed_batches(spark, out):
    table = make_counter_table(spark, out)
    assert table.read().isEmpty()
    add(spark, table, [(1, 10), (2, 20)], batch=0)
    even_partition_files = {
        file for file in table.read().inputFiles() if "part=0" in file
    }

    for batch_id in (1, 1, 0):
        add(spark, make_counter_table(spark, out), [(1, 1), (3, 3)], batch_id)

    assert_same_rows(table.read(), [(1, 11), (2, 20), (3, 3)])
    assert even_partition_files and even_partition_files < set(
        table.read().inputFiles()
    )


def test_interrupted_merge_keeps_previous_snapshot_and_can_be_retried(
    spark, out, monkeypatch
):
    table = make_counter_table(spark, out)
    add(spark, table, [(1, 10)], batch=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        add(spark, table, [(1, 1)], batch=1)
    assert_same_rows(table.read(), [(1, 10)])
    add(spark, table, [(1, 1)], batch=1)
    assert_same_rows(table.read(), [(1, 11)])


def test_commit_file_is_never_overwritten(spark, out):
    fs = HadoopFileSystem(spark)
    fs.write_text(f"{out}/1.json", "first", replace=False)
    with pytest.raises(Exception, match="exists"):
        fs.write_text(f"{out}/1.json", "second", replace=False)
    assert fs.read_text(f"{out}/1.json") == "first"


def test_cleanup_deletes_only_current_run_files_and_lists_other_unreferenced_paths(
    spark, out, monkeypatch
):
    monkeypatch.setattr(snapshots, "RETAINED_COMMITS", 1)
    make_counter_table(spark, out).replace(
        create_small_dataframe(spark, [(1, 0)], SCHEMA)
    )
    previous_run_files = list_data_files(out)
    monkeypatch.setattr("meterloom.sources.files._MADE_IN_THIS_RUN", set())
    table = make_counter_table(spark, out)
    for amount in range(1, 5):
        table.replace(create_small_dataframe(spark, [(1, amount)], SCHEMA))
    assert previous_run_files < list_data_files(out) and len(list_data_files(out)) == 3
    assert_same_rows(table.read(), [(1, 4)])
    referenced_files = {
        file
        for file in list_data_files(out)
        if str(file.parent) not in find_unreferenced_paths(spark, out)
    }
    assert {file.name for file in referenced_files} == {
        Path(file).name for file in table.read().inputFiles()
    }


def test_file_and_commit_counts_stay_bounded_across_table_instances(spark, out):
    entry_counts = []
    for amount in range(50):
        make_counter_table(spark, out).replace(
            create_small_dataframe(spark, [(1, amount)], SCHEMA)
        )
        entry_counts.append(len(list(Path(out).rglob("*"))))
    assert len(set(entry_counts[snapshots.RETAINED_COMMITS :])) == 1
    assert len(list(Path(out, "commits").glob("*.json"))) == snapshots.RETAINED_COMMITS


def test_corrections_merge_is_order_independent_and_idempotent(spark, odd_fleet, out):
    readings_df = meter_readings(spark, odd_fleet)
    corrections_df = read_table(spark, odd_fleet, "reading_corrections")
    table = corrections.versions_table(spark, out)
    corrections.merge(
        table, readings_df.limit(0), corrections_df.filter("correction_id % 2 = 1")
    )
    corrections.merge(table, readings_df, corrections_df.limit(0))
    corrections.merge(table, readings_df.limit(0), corrections_df)
    corrections.merge(
        table, readings_df.filter("reading_id % 2 = 0"), corrections_df.limit(0)
    )
    expected = run_sql(odd_fleet, sql.load_statements()["merge_corrections"])[1]
    assert_same_rows(versions.get_current_readings(table.read()), expected)


def test_merge_rewrites_only_affected_day_and_bucket(spark, tmp_path, out):
    rows = [
        make_reading(START + timedelta(days=day), meter_id)
        for day in range(3)
        for meter_id in range(12)
    ]
    data_dir = write_tables(tmp_path, meter_readings=rows)
    loading.merge_corrections(spark, data_dir, out)

    def merge_and_get_stats(filename, correction_rows):
        existing_files = list_data_files(out)
        deliver_file(data_dir, filename, correction_rows, "reading_corrections")
        with setting(spark, METER_BUCKETS_CONF, "4"):
            voltages = [
                row.voltage
                for row in loading.merge_corrections(spark, data_dir, out).collect()
            ]
        return (
            len({file.parent for file in list_data_files(out) - existing_files}),
            len(voltages),
            max(voltages),
        )

    # The first correction also repartitions the whole table because the bucket count has changed.
    assert merge_and_get_stats(
        "first", [make_correction(5, "upsert", voltage=240)]
    ) == (12, 36, 240)
    assert merge_and_get_stats(
        "second", [make_correction(6, "upsert", voltage=241)]
    ) == (1, 36, 241)
    stale_corrections = [
        make_correction(6, "upsert", voltage=241),
        make_correction(4, "delete"),
    ]
    assert merge_and_get_stats("repeated_and_outdated", stale_corrections) == (
        0,
        36,
        241,
    )


def test_restatement_overwrites_only_affected_days(spark, out):
    table = corrections.daily_report_table(spark, out)
    initial_df = make_dataframe(
        spark, [make_reading(voltage="1e300"), make_reading(NEXT_MONTH, voltage=220)]
    )
    corrections.restate_daily_report(
        table, initial_df, make_dataframe(spark, [], "reading_corrections")
    )
    updated_rows = [
        make_reading(voltage="1e300"),
        make_reading(START + timedelta(minutes=1), voltage=231),
        make_reading(NEXT_MONTH),
    ]

    corrections.restate_daily_report(
        table,
        make_dataframe(spark, updated_rows),
        make_dataframe(spark, [make_correction(1, "delete")], "reading_corrections"),
    )

    assert_same_rows(
        table.read(), [(START.date(), 1, 231.0), (NEXT_MONTH.date(), 1, 220.0)]
    )


def test_daily_refresh_resumes_from_first_uncommitted_batch(
    spark, odd_fleet, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, allowed=1)
        loading.refresh_daily_voltage(spark, odd_fleet, out)
    assert daily_voltage.totals_table(spark, out).last_batch() == 1

    for _ in range(2):
        result_df = loading.refresh_daily_voltage(spark, odd_fleet, out)

    assert daily_voltage.totals_table(spark, out).last_batch() == 3
    assert_same_rows(
        result_df, run_sql(odd_fleet, sql.load_statements()["refresh_daily_voltage"])[1]
    )


@pytest.mark.parametrize("arrival", [START - timedelta(days=1), START, NEXT_MONTH])
def test_new_file_is_aggregated_incrementally_regardless_of_arrival_time(
    spark, tmp_path, out, arrival
):
    data_dir = write_tables(
        tmp_path, meter_readings=[make_reading(voltage=230, received_at=START)]
    )
    loading.refresh_daily_voltage(spark, data_dir, out)
    Path(data_dir, "meter_readings.parquet", "part-0.parquet").unlink()
    deliver_file(
        data_dir,
        "rest [2]",
        [
            make_reading(meter=meter_id, voltage=240, received_at=arrival)
            for meter_id in (1, 2)
        ],
    )

    result_df = loading.refresh_daily_voltage(spark, data_dir, out)

    day = date(2023, 3, 5)
    assert_same_rows(
        result_df,
        [(1, day, 2, 2, 235.0, max(START, arrival)), (2, day, 1, 1, 240.0, arrival)],
    )


def test_incremental_load_preserves_partition_columns(spark, tmp_path, out):
    for meter_id in (1, 2):
        readings_df = make_dataframe(spark, [make_reading(meter=meter_id)])
        readings_df.write.parquet(
            str(tmp_path / "meter_readings.parquet"),
            mode="append",
            partitionBy="meter_id",
        )
        result_df = loading.refresh_daily_voltage(spark, str(tmp_path), out)
    assert_same_rows(result_df.select("meter_id", "reading_count"), [(1, 1), (2, 1)])


def test_overwritten_file_is_not_double_counted(spark, tmp_path, out):
    for rows in ([make_reading()], [make_reading(), make_reading(voltage=240)]):
        result_df = loading.refresh_daily_voltage(
            spark, write_tables(tmp_path, meter_readings=rows), out
        )
    assert_same_rows(result_df.select("reading_count", "avg_voltage"), [(2, 235.0)])


def test_late_announcement_resolves_pending_lines_after_failed_commit(
    spark, out, monkeypatch
):
    raw_lines = [
        HEADER,
        "5/3/2023;12:00:00;1;0;230;4;0;1;17",
        "5/3/2023;noon;1;0;230;4;0;1;17",
    ]
    rows = [
        {"file_id": f, "line_no": n, "line_text": text}
        for f in (1, 2)
        for n, text in enumerate(raw_lines, start=1)
    ]
    lines_df = make_dataframe(spark, rows, "export_lines")
    files_df = make_dataframe(
        spark, [{"file_id": 1, "meter_id": 7, "announced_at": START}], "export_files"
    )
    ingest.load_lines(lines_df, files_df.limit(0), out)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        ingest.load_lines(lines_df.limit(0), files_df, out)

    result_df = ingest.load_lines(lines_df.limit(0), files_df, out)

    pending_rows = [(2, line_no, None, "unannounced_file", None) for line_no in (2, 3)]
    expected = [(1, 2, 7, None, 230.0), (1, 3, 7, "bad_time", None), *pending_rows]
    assert_same_rows(
        result_df.select("file_id", "line_no", "meter_id", "reject_reason", "voltage"),
        expected,
    )
    assert_same_rows(
        ingest.load_lines(lines_df, files_df, out),
        ingest.load_lines(lines_df, files_df, f"{out}_fresh"),
    )


def test_reingesting_files_adds_only_missing_lines(spark, odd_fleet, out):
    lines_df = read_table(spark, odd_fleet, "export_lines")
    files_df = read_table(spark, odd_fleet, "export_files")
    ingest.load_lines(lines_df.filter("line_no < 40"), files_df, out)
    ingest.load_lines(lines_df, files_df, out)
    existing_files = set(Path(out).rglob("*.parquet"))

    ingested_df = loading.ingest_export_files(spark, odd_fleet, out)

    assert set(Path(out).rglob("*.parquet")) == existing_files
    assert_same_rows(
        ingested_df, run_sql(odd_fleet, sql.load_statements()["ingest_export_files"])[1]
    )
    quarantined_df = ingest.load_lines(lines_df, files_df, out).filter(
        "outcome = 'quarantined'"
    )
    assert (
        quarantined_df.join(lines_df, lines_df.columns).count()
        == ingested_df.filter("reject_reason IS NOT NULL").count()
        > 0
    )


def test_file_check_logs_missing_and_empty_files(spark, odd_fleet, caplog):
    loading.check_export_files(spark, odd_fleet)
    assert "1 export files are missing and 1 are empty" in caplog.text


def test_text_export_round_trips_readings(spark, odd_fleet, out):
    loading.export_readings_text(spark, odd_fleet, out)
    lines_per_file = [
        path.read_text().splitlines() for path in Path(out, "export").glob("*.csv")
    ]
    assert len(lines_per_file) > 1
    assert all(
        lines[0] == HEADER and HEADER not in lines[1:] for lines in lines_per_file
    )
    dfs = read_exports(spark, f"{out}/export"), meter_readings(spark, odd_fleet)
    assert_same_rows(
        *(
            parse(df, required=TYPED_COLUMNS[:1], optional=TYPED_COLUMNS[1:])
            for df in dfs
        )
    )


def test_zero_fill_replaces_only_missing_measurements(spark, tmp_path, out):
    row = make_reading(reading_date="?", voltage="ERR", sub_metering_3=None)
    preparation.fill_missing_with_zero(
        spark, write_tables(tmp_path, meter_readings=[row]), out
    )
    expected = (
        1,
        1,
        "?",
        "12:00:00",
        1.0,
        0.1,
        0.0,
        4.4,
        0.0,
        1.0,
        0.0,
        row["received_at"],
    )
    assert_same_rows(spark.read.parquet(f"{out}/zero_filled_readings"), [expected])
