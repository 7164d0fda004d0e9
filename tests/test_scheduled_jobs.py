"""End-to-end tests for the analytics, training and scoring jobs and the refresh cycle."""

import csv
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from meterloom.jobs import analytics, prediction, refresh, training
from meterloom.models.scoring import match_on_voltage
from meterloom.models.store import MissingModelError
from meterloom.plans import reports
from meterloom.schema import HEADER, SOURCE_FIELDS
from meterloom.session import create_small_dataframe
from meterloom.sources.exports import read_exports
from tests import support
from tests.support import assert_same_rows, make_household_readings, make_reading

# Synthetic test data: three readings and one outage.
LINES = [
    "16/12/2006;17:24:00;4.216;0.418;234.840;18.400;0.000;1.000;17.000",
    "16/12/2006;17:25:00;5.360;0.436;233.630;23.000;0.000;1.000;16.000",
    "28/4/2007;00:21:00;?;?;?;?;?;?;",
    "28/4/2007;17:24:00;1.0;0.2;234.840;5.0;0.0;1.0;3.0",
]


def write_export_file(directory: Path, lines, filename="meter.txt") -> str:
    (directory / filename).write_text("\n".join([HEADER, *lines]) + "\n")
    return str(directory / filename)


def read_csv_rows(path) -> list[list[str]]:
    with open(path, newline="") as file:
        return list(csv.reader(file))


def as_line(row) -> str:
    return ";".join(row[field] for field in SOURCE_FIELDS)


def test_text_files_and_line_archive_return_same_rows(spark, odd_fleet, tmp_path):
    archive_path = f"{odd_fleet}/export_lines.parquet"
    lines = sorted(spark.read.parquet(archive_path).filter("line_no > 1").collect())
    for file_id in {line.file_id for line in lines}:
        write_export_file(
            tmp_path,
            [line.line_text or "" for line in lines if line.file_id == file_id],
            f"{file_id}.txt",
        )
    assert_same_rows(
        read_exports(spark, str(tmp_path)), read_exports(spark, archive_path)
    )


def test_analytics_publishes_three_reports_and_replaces_them_on_rerun(
    spark, tmp_path, out, capsys
):
    publish_dir = tmp_path / "shared_drive"
    analytics.run(
        spark,
        write_export_file(tmp_path, ["1/1/2000;00:00:00;9;9;9;9;9;9;9"]),
        out,
        str(publish_dir),
    )
    (publish_dir / "notes.txt").write_text("not ours")

    analytics.run(spark, write_export_file(tmp_path, LINES), out, str(publish_dir))

    expected = {
        "power_by_hour": [
            ["Time", "avg_power"],
            ["00:21:00", ""],
            ["17:24:00", "2.608"],
            ["17:25:00", "5.36"],
        ],
        "avg_voltage_by_day": [
            ["Date", "avg_voltage"],
            ["16/12/2006", "234.235"],
            ["28/4/2007", "234.84"],
        ],
        "submetering_stats": [
            [f"avg_sub_metering_{number}" for number in (1, 2, 3)],
            ["0.0", "1.0", "12.0"],
        ],
    }
    assert {path.name for path in publish_dir.glob("[!.]*")} == {
        f"{name}_final.csv" for name in expected
    }
    assert [
        path.read_text() for path in tmp_path.glob("shared_drive_earlier/*/notes.txt")
    ] == ["not ours"]
    for name, rows in expected.items():
        assert read_csv_rows(publish_dir / f"{name}_final.csv") == rows
        assert (
            sorted(
                row
                for part_file in Path(out, name).glob("*.csv")
                for row in read_csv_rows(part_file)[1:]
            )
            == rows[1:]
        )
    assert "234.84" in capsys.readouterr().out


def test_analytics_rejects_conflicting_publish_dir(spark, tmp_path, out):
    with pytest.raises(analytics.PublishDirConflictError):
        analytics.run(spark, write_export_file(tmp_path, LINES), out, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["meter.txt"]


def test_published_csv_preserves_keys_verbatim(spark, tmp_path, out):
    dates = [" 5/3/2023 ", 'a,"b"', "two\nlines", "back\\slash"]
    data_dir = support.write_tables(
        tmp_path, meter_readings=[make_reading(reading_date=date) for date in dates]
    )
    reports.voltage_by_date_report(spark, data_dir, out)
    assert [
        row[0]
        for row in read_csv_rows(f"{out}/published/avg_voltage_by_day_final.csv")[1:]
    ] == sorted(dates)


@pytest.mark.parametrize("job", [analytics, training])
@pytest.mark.parametrize("problem", ["missing", "empty"])
def test_missing_or_empty_source_produces_no_output(
    spark, tmp_path, out, caplog, job, problem
):
    source_path = (
        write_export_file(tmp_path, ["", HEADER])
        if problem == "empty"
        else str(tmp_path / "absent.txt")
    )
    assert job.run(spark, source_path, out).isEmpty()
    assert f"is {problem}" in caplog.text
    assert not Path(out).exists()


def test_training_saves_three_models_and_reports_metrics(spark, tmp_path, out):
    rows = make_household_readings(900) + make_household_readings(30)
    train, test = (
        [row for row in rows if support.is_held_out(as_line(row)) == is_test]
        for is_test in (False, True)
    )

    metrics = training.run(
        spark, write_export_file(tmp_path, [*map(as_line, rows), LINES[2]]), out
    ).collect()

    assert [row.model for row in metrics] == [
        "LinearRegression",
        "RandomForestRegressor",
        "GBTRegressor",
    ]
    assert metrics[0].rmse == pytest.approx(support.linear_rmse(train, test))
    for row, model in zip(
        metrics, training.model_store(spark, out).newest().values(), strict=True
    ):
        assert row[1:4] == (
            len(train),
            len(test),
            pytest.approx(support.model_rmse(model, test)),
        )
    report_lines = Path(out, "model_results.txt").read_text().splitlines()
    assert report_lines == [
        f"{row.model} - RMSE: {row.rmse}, MAE: {row.mae}, R2: {row.r2}"
        for row in metrics
    ]


def test_voltage_join_distributes_skewed_key_across_partitions(spark):
    scored_df = create_small_dataframe(
        spark, [(230.0, 1.0, 2.0, 3.0)] * 200, prediction.PREDICTIONS_SCHEMA
    )
    partition_sizes = [
        count
        for _, count in match_on_voltage(scored_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200**3 and max(partition_sizes) <= 200**3 / 6


def test_scoring_without_models_raises_before_writing(spark, tmp_path, out):
    with pytest.raises(MissingModelError):
        prediction.run(
            spark, write_export_file(tmp_path, LINES), str(tmp_path / "no_models"), out
        )
    assert not Path(out).exists()


def test_refresh_retries_once_and_resumes_from_failed_stage(
    spark, tmp_path, out, monkeypatch
):
    rows = support.assign_reading_ids(make_household_readings(800))
    source_path = (
        f"{support.write_tables(tmp_path, meter_readings=rows)}/meter_readings.parquet"
    )
    calls = []
    failure_counts = {"analyse": 1, "score_sample": 2}

    def inject_failures(module, name):
        original_func = getattr(module, name)

        def flaky_stage(*args, **kwargs):
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError(f"{name} lost its connection")
            return original_func(*args, **kwargs)

        monkeypatch.setattr(module, name, flaky_stage)

    for stage in (
        (analytics, "analyse"),
        (training, "train"),
        (prediction, "score_sample"),
    ):
        inject_failures(*stage)
    with pytest.raises(OSError, match="score_sample"):
        refresh.run(spark, source_path, out, cycle="noon", retry_delay=0)

    summary = refresh.run(
        spark, source_path, out, cycle="noon", retry_delay=0
    ).collect()

    assert_same_rows(refresh.run(spark, source_path, out, cycle="noon"), summary)
    assert calls == ["analyse"] * 2 + ["train"] + ["score_sample"] * 3
    train, test = (
        [row for row in rows if support.is_held_out(row["reading_id"]) == is_test]
        for is_test in (False, True)
    )
    sample = [
        row
        for row in rows
        if support.hash_key(row["reading_id"]) / 2**32 < 500 / len(rows)
    ]
    coefs, (features, voltages) = support.numpy_fit(
        *support.to_feature_label_arrays(train)
    ), support.to_feature_label_arrays(rows)
    expected = [
        ("power_by_hour", 800, features[:, 0].max()),
        ("avg_voltage_by_day", 2, max(voltages[:720].mean(), voltages[720:].mean())),
        ("submetering_stats", 1, 0.0),
        ("model_results", 3, support.linear_rmse(train, test)),
        (
            "voltage_predictions",
            len(sample),
            coefs[0]
            + support.to_feature_label_arrays(sample)[0].mean(axis=0) @ coefs[1:],
        ),
    ]
    assert_same_rows(summary, expected)


def test_refresh_publishes_reports_without_complete_readings(
    spark, tmp_path, out, caplog
):
    rows = [
        make_reading(voltage="?"),
        make_reading(**dict.fromkeys(SOURCE_FIELDS)),
        make_reading(reading_time="", voltage=""),
    ]
    source_path = (
        f"{support.write_tables(tmp_path, meter_readings=rows)}/meter_readings.parquet"
    )
    expected = [
        ("power_by_hour", 3, 1.0),
        ("avg_voltage_by_day", 2, None),
        ("submetering_stats", 1, 0.0),
    ]
    assert_same_rows(refresh.run(spark, source_path, out), expected)
    assert re.search("no complete readings", caplog.text)


def test_cycle_name_rounds_down_to_even_hour():
    assert refresh.cycle_name(datetime(2024, 3, 5, 9, 59)) == "2024-03-05T08"
