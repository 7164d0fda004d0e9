from pathlib import Path

import pytest

from meterloom.cli import main
from meterloom.plans.catalog import QUERIES
from meterloom.schema import HEADER


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_jobs_accept_path_arguments(spark, small_fleet, tmp_path, out):
    source = tmp_path / "meter.txt"
    source.write_text(f"{HEADER}\n5/3/2023;12:00:00;1.0;0.1;230.0;4.4;0;1;17\n")
    main(["analytics", "--source", str(source), "--output", out])
    main(
        [
            "predict",
            "--source",
            str(source),
            "--models",
            f"{small_fleet}/saved_models.parquet",
            "--output",
            out,
        ]
    )
    assert (
        Path(out, "published", "power_by_hour_final.csv").read_text()
        == "Time,avg_power\n12:00:00,1.0\n"
    )
    assert (
        Path(out, "voltage_predictions.csv")
        .read_text()
        .splitlines()[1]
        .startswith("230.0,")
    )


def test_spark_ml_models_give_same_predictions_after_import(
    spark, small_fleet, tmp_path, out
):
    source = f"{small_fleet}/export_lines.parquet"
    store = str(tmp_path / "store")
    main(["train", "--source", source, "--output", out, "--spark-ml"])
    main(["import-models", "--source", out, "--models", store])
    predictions = []
    for models_path in (out, store):
        main(["predict", "--source", source, "--models", models_path, "--output", out])
        predictions.append(Path(out, "voltage_predictions.csv").read_text())
    assert {model_dir.name for model_dir in Path(out).glob("*_model")} == {
        "lr_model",
        "rf_model",
        "gbt_model",
    }
    assert predictions[0] == predictions[1]


def test_query_writes_result_to_parquet(spark, small_fleet, out):
    main(["query", "power_by_clock_hour", "--data", small_fleet, "--output", out])
    assert spark.read.parquet(f"{out}/results/power_by_clock_hour").count() == 48


def test_stream_processes_available_data_and_stops(spark, small_fleet, out, capsys):
    main(
        [
            "stream",
            "status",
            "--source",
            f"{small_fleet}/meter_readings.parquet",
            "--output",
            out,
        ]
    )
    assert "latest_voltage" in capsys.readouterr().out
    assert not spark.streams.active


def test_scoring_stream_requires_models_argument(out, capsys):
    with pytest.raises(SystemExit):
        main(["stream", "scoring", "--source", "inbox", "--output", out])
    assert "needs --models" in capsys.readouterr().err


def test_predict_without_models_exits_with_clear_error(spark, out, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["predict", "--source", "exports", "--models", out, "--output", out])
    assert "train first" in capsys.readouterr().err
