"""Test streaming jobs across micro-batches, including recovery from a crash between sink write and checkpoint commit."""

import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterloom.jobs.training import model_store
from meterloom.plans import sql, streams
from meterloom.session import SHUFFLE_PARTITIONS_CONF, setting
from meterloom.streaming import (
    growing,
    ingest,
    latest,
    model_error,
    refit,
    reports,
    scoring,
    status,
    windows,
)
from meterloom.streaming.batches import (
    MIN_STATE_PARTITIONS,
    STATE_PARTITIONS_CONF,
    read_file_stream,
)
from tests import support
from tests.support import (
    assert_same_rows,
    deliver_file,
    make_household_readings,
    assign_reading_ids,
    write_file,
)

JOBS = {
    "stream_analytics": reports,
    "stream_two_hour_windows": windows,
    "stream_latest_readings": latest,
    "stream_meter_status": status,
    "stream_linear_refit": refit,
    "stream_score_voltage": scoring,
    "stream_model_error": model_error,
    "stream_ingest_exports": ingest,
}


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just before it, forcing that batch to be replayed."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ):
            path.unlink()


@pytest.mark.parametrize("name", ["stream_latest_readings", "stream_two_hour_windows"])
def test_large_table_merges_batches_in_bulk_and_reads_include_staged_rows(
    spark, odd_fleet, tmp_path, out, monkeypatch, name
):
    for attr_name, value in (
        ("SMALL_TABLE_BYTES", 0),
        ("STAGED_SHARE", 100),
        ("MAX_STAGED_BATCHES", 2),
    ):
        monkeypatch.setattr(growing, attr_name, value)
    job, input_dir = JOBS[name], tmp_path / "inbox"
    rows = pq.read_table(f"{odd_fleet}/meter_readings.parquet").to_pylist()

    for file_indices in ((0, 1, 2), (3,), ()):
        for file_index in file_indices:
            write_file(input_dir / f"{file_index}.parquet", rows[file_index::4])
        job.start(
            read_file_stream(spark, str(input_dir), files_per_batch=1), out
        ).awaitTermination()
        remove_last_checkpoint_commit(out)

    assert len(list(Path(out, job.NAME, "merged", "commits").glob("*.json"))) == 2
    assert_same_rows(
        job.read(spark, out), support.run_sql(odd_fleet, sql.load_statements()[name])[1]
    )


def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, odd_fleet, out
):
    with setting(spark, SHUFFLE_PARTITIONS_CONF, "5000"):
        streams.stream_meter_status(spark, odd_fleet, out)
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "5000"
    partitions = list(Path(out).glob("checkpoints/*/state/0/[0-9]*"))
    assert len(partitions) == max(
        spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
    )


def test_state_partition_count_is_configurable(spark, odd_fleet, out):
    with setting(spark, STATE_PARTITIONS_CONF, "3"):
        streams.stream_meter_status(spark, odd_fleet, out)
    assert len(list(Path(out).glob("checkpoints/*/state/0/[0-9]*"))) == 3


def test_linear_refit_returns_nulls_for_meter_with_constant_feature(spark, tmp_path):
    rows = [
        row | {"global_reactive_power": "0.1"} for row in make_household_readings(150)
    ]
    result_df = streams.stream_linear_refit(
        spark, support.write_tables(tmp_path, parts=4, meter_readings=rows)
    )
    assert_same_rows(result_df, [(1, 150, None, None, None, None)])


def test_models_are_retrained_at_each_window_boundary_regardless_of_batching(
    spark, tmp_path, out
):
    # Readings are one minute apart starting at 12:00, so each of the first three files crosses an even-hour boundary.
    rows = assign_reading_ids(make_household_readings(420))
    data_dir = support.write_tables(tmp_path)
    for start in range(0, 420, 130):
        deliver_file(data_dir, str(start), rows[start : start + 130])
        streams.stream_retrain_and_score(spark, data_dir, out)
    remove_last_checkpoint_commit(out)

    scored_rows = sorted(
        streams.stream_retrain_and_score(spark, data_dir, out).collect()
    )

    models = {
        version.model_id: version.model
        for version in model_store(spark, out).all_versions()
    }
    assert [row.model_id_lr for row in scored_rows] == [1] * 130 + [4] * 130 + [
        7
    ] * 130 + [10] * 30
    assert len(models) == 12
    assert models[7].coefficients == pytest.approx(
        support.numpy_fit(*support.to_feature_label_arrays(rows[:239]))[1:]
    )
    features = support.to_feature_label_arrays(rows)[0]
    for row, row_features in zip(scored_rows, features, strict=True):
        assert row[4:7] == pytest.approx(
            [
                support.reference_predict(models[model_id], row_features)
                for model_id in row[7:]
            ]
        )

    streams.stream_retrain_and_score(spark, data_dir, f"{out}_at_once")
    for model_id, model in enumerate(
        model_store(spark, f"{out}_at_once").newest().values(), start=10
    ):
        assert model.predict(features.T) == pytest.approx(
            models[model_id].predict(features.T)
        )
