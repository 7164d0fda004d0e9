"""Check the operators' physical plans for properties that affect performance at scale."""

import re

import pytest

from meterloom.models import scoring
from meterloom.models.store import saved_models
from meterloom.operators import (
    cleaning,
    export_lines,
    load,
    quality,
    reports,
    timeline,
    versions,
)
from meterloom.session import setting
from meterloom.sources.tables import meter_readings, read_table

# Methods whose bytecode exceeds this size are interpreted by the JVM and never JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000

EXPECTED_SHUFFLES = {
    "typing": 0,
    "classifying lines": 0,
    "exporting": 0,
    "plausibility": 0,
    "scoring": 0,
    "scoring as of arrival": 0,
    "three reports": 1,
    "errors by meter": 1,
    "missing values": 1,
    "current versions": 1,
    "restating": 2,
    "daily energy": 2,
    "rolling mean": 2,
    "quarter hours": 2,
}


@pytest.fixture(scope="module")
def plans(spark, small_fleet):
    readings_df = meter_readings(spark, small_fleet)
    store = saved_models(spark, small_fleet)
    complete_df = cleaning.complete_readings(
        readings_df, "reading_id", "meter_id", "received_at"
    )
    return {
        "typing": cleaning.typed_readings(readings_df),
        "classifying lines": export_lines.classify_lines(
            read_table(spark, small_fleet, "export_lines")
        ),
        "exporting": export_lines.format_export_fields(readings_df),
        "plausibility": quality.implausible_readings(readings_df),
        "scoring": scoring.predict_wide(complete_df, store.newest()),
        "scoring as of arrival": scoring.score_as_of_arrival(
            complete_df, store.all_versions()
        ),
        "three reports": reports.build_stacked_reports(readings_df),
        "errors by meter": scoring.errors_by(complete_df, store.newest(), "meter_id"),
        "missing values": cleaning.missing_value_profile(readings_df),
        "current versions": versions.get_latest_versions(
            versions.readings_to_versions(readings_df)
        ),
        "restating": versions.daily_voltage_before_and_after(
            versions.readings_to_versions(readings_df)
        ),
        "daily energy": load.daily_energy(readings_df),
        "rolling mean": timeline.rolling_power(readings_df),
        "quarter hours": timeline.resample_to_quarter_hours(readings_df),
    }


@pytest.fixture
def explained(spark, capsys):
    def explain(df, mode):
        """Return the explain output with AQE disabled, since AQE defers code generation until execution."""
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_joins_or_python_udfs(plans, explained, name):
    plan = explained(plans[name], "simple")
    assert plan.count("Exchange ") == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Join|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_codegen_methods_stay_below_jit_size_limit(plans, explained, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(plans[name], "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_report_prunes_unused_columns(spark, small_fleet, explained):
    report_df = reports.build_report(
        meter_readings(spark, small_fleet), reports.VOLTAGE_REPORT
    )
    assert "ReadSchema: struct<reading_date:string,voltage:string>" in explained(
        report_df, "formatted"
    )


def test_preview_pushes_down_reading_id_filter(spark, small_fleet, explained):
    preview_df = cleaning.preview(meter_readings(spark, small_fleet))
    assert "PushedFilters: [In(reading_id" in explained(preview_df, "formatted")
