"""Results worked out by hand on a few rows with ties, boundaries and missing values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterloom.plans.catalog import QUERIES
from meterloom.schema import ACTIVE_POWER, INTENSITY, REACTIVE_POWER, VOLTAGE
from tests.support import START, assert_same_rows, make_reading, write_tables

DAY = START.date()


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_power_reading(power, timestamp=START, meter=1, **fields) -> dict:
    return make_reading(timestamp, meter, global_active_power=power, **fields)


def make_high_load_reading(**fields) -> dict:
    """Build a reading that takes the right branch in every tree of the test models; the default reading goes left."""
    return make_power_reading(
        4, global_reactive_power=0.5, global_intensity=16, **fields
    )


def make_line_rows(file_id: int, *lines: str | None) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, readings=(), **tables):
        return QUERIES[query_name](
            spark, write_tables(tmp_path, meter_readings=readings, **tables)
        )

    return run_query


def test_daily_peak_load(result):
    rows = [
        make_power_reading(4, at(minutes=2)),
        make_power_reading(4, voltage="?"),
        make_power_reading(4, voltage=240),
        make_power_reading(0),
        make_power_reading("?"),
    ]
    rows += [
        make_power_reading(-1, at(hours=12)),
        make_power_reading(9, reading_time="24:00:00"),
    ]
    expected = [
        (1, DAY, 4.0, START, None, 3.0, 0.75),
        (1, date(2023, 3, 6), -1.0, at(hours=12), 230.0, -1.0, None),
    ]
    assert_same_rows(result("daily_peak_load", rows), expected)


def test_daily_energy_breakdown(result):
    rows = [
        make_power_reading(0.6),
        make_power_reading(1.8, at(seconds=59), sub_metering_1=4),
        make_power_reading(0.3, at(seconds=60)),
    ]
    rows.append(make_power_reading(9, at(minutes=2), sub_metering_3=None))
    assert_same_rows(
        result("daily_energy_breakdown", rows),
        [(1, DAY, 2, 25.0, 2.0, 2.0, 34.0, -13.0)],
    )


def test_calendar_rollup(result):
    rows = [
        make_power_reading(1),
        make_power_reading(2, reading_date="05/03/2023", reading_time="?"),
        make_power_reading(6, at(days=26)),
    ]
    rows += [
        make_power_reading("?", at(days=27)),
        make_power_reading(9, reading_date="31/2/2023"),
    ]
    expected_daily = [
        ("day", "2023-03-05", 2, 1.5),
        ("day", "2023-03-31", 1, 6.0),
        ("day", "2023-04-01", 1, None),
    ]
    expected_rollups = [("month", "2023-03", 3, 3.0), ("month", "2023-04", 1, None)]
    expected_rollups += [("year", "2023", 4, 3.0), ("all", "all", 4, 3.0)]
    assert_same_rows(
        [row[:4] for row in result("calendar_rollup", rows).collect()],
        expected_daily + expected_rollups,
    )


def test_submetering_by_refresh(result):
    arrivals = [
        (at(seconds=-1), "?"),
        (START, 2),
        (at(hours=2, seconds=-1), 4),
        (at(hours=7), 9),
    ]
    actual_df = result(
        "submetering_by_refresh",
        [make_reading(received_at=ts, sub_metering_1=wh) for ts, wh in arrivals],
    )
    expected = [(START, 1, 1, None), (at(hours=2), 2, 3, 3.0), (at(hours=8), 1, 4, 5.0)]
    assert_same_rows(actual_df, [(*row, 1.0, 17.0) for row in expected])


def test_feature_drift_by_month(result):
    def compute_psi(month_counts: list[int], overall_counts: list[int]) -> float:
        month_dist, overall_dist = (
            [(count + 1) / (sum(bins) + 10) for count in (bins + [0] * 9)[:10]]
            for bins in (month_counts, overall_counts)
        )
        return sum((p - q) * math.log(p / q) for p, q in zip(month_dist, overall_dist))

    # For powers 1, 1 and 5, six decile boundaries are 1 and three are 5, so the two values fall into different bins.
    actual_df = result(
        "feature_drift_by_month",
        [
            make_power_reading(1),
            make_power_reading(1),
            make_power_reading(5, at(days=27)),
            make_power_reading(7, voltage="?"),
        ],
    )
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    expected = [
        (march, ACTIVE_POWER, 2, compute_psi([2, 0], [2, 1])),
        (april, ACTIVE_POWER, 1, compute_psi([0, 1], [2, 1])),
    ]
    for constant_feature in (REACTIVE_POWER, INTENSITY, VOLTAGE):
        expected += [
            (march, constant_feature, 2, compute_psi([2], [3])),
            (april, constant_feature, 1, compute_psi([1], [3])),
        ]
    assert_same_rows(actual_df, expected)


def test_partial_dependence(result):
    rows = [
        make_power_reading(3, global_reactive_power=0.25),
        make_power_reading(4, global_reactive_power=0.75),
    ]
    actual_df = result("partial_dependence", rows)
    # A power of 3 equals the random forest's split threshold and goes left. The fifth decile is still the smaller value.
    means = {"lr": (229.45, 228.45), "rf": (233.5, 230.5), "gbt": (229.0, 229.0)}
    expected = [
        (kind, ACTIVE_POWER, decile, 3.0 + (decile > 5), means[kind][decile > 5])
        for kind in means
        for decile in range(1, 10)
    ]
    assert_same_rows(actual_df.filter(actual_df.feature_name == ACTIVE_POWER), expected)


def test_infer_export_schema(result):
    rows = make_line_rows(
        1, "\ufeffa;b; c;d", "+1;2;?;", "Date;x", " ", None, " 7 ;1e3;3;;9", "8"
    ) + make_line_rows(2, None, "1;2")
    expected = [
        ("a", "integer", 3, 0),
        ("b", "double", 2, 0),
        (" c", "string", 2, 1),
        ("d", "string", 0, 0),
    ]
    actual_df = result("infer_export_schema", export_lines=rows)
    assert_same_rows(
        actual_df,
        [(1, position, *row) for position, row in enumerate(expected, start=1)],
    )


def test_fleet_daily_peak(result):
    first_quarter = [
        make_power_reading(1),
        make_power_reading(3, at(seconds=899)),
        make_power_reading(3, meter=2),
    ]
    second_quarter = [
        make_power_reading(5, at(seconds=900)),
        make_power_reading("?", at(seconds=900), meter=2),
    ]
    assert_same_rows(
        result("fleet_daily_peak", first_quarter + second_quarter),
        [(DAY, START, 5.0, 2, 5 / 8)],
    )


def test_delivery_delays(result):
    delays = [(0, -1), (0, 0), (1, -1), (1, 0), (7, -1), (7, 0)]
    rows = [
        make_reading(received_at=at(hours=2, days=days, seconds=seconds))
        for days, seconds in delays
    ]
    assert_same_rows(
        result("delivery_delays", [*rows, make_reading(reading_time=None)]),
        [(1, 6, 1, 2, 2, 1)],
    )


def test_implausible_readings(result):
    # At 230 V and 4.4 A the power limit is 1.1632 kW; at 1 kW the sub-metering limit is 21.33 Wh per minute.
    valid_rows = [
        make_power_reading(1.16),
        make_power_reading(9, voltage="?"),
        make_reading(sub_metering_1=3.3),
        make_reading(received_at=START),
    ]
    valid_rows.append(make_reading(received_at=at(days=366)))
    invalid_rows = [
        make_power_reading(-1.17),
        make_reading(sub_metering_1=3.4),
        make_reading(received_at=at(seconds=-1)),
    ]
    invalid_rows.append(make_reading(received_at=at(days=366, seconds=1)))
    expected = [
        (6, "negative_power"),
        (6, "power_above_apparent"),
        (7, "circuits_above_total"),
        (8, "clock_ahead"),
    ]
    assert_same_rows(
        result("implausible_readings", valid_rows + invalid_rows).drop("meter_id"),
        [*expected, (9, "clock_reset")],
    )


def test_resample_quarter_hours(result):
    def from_midnight(minutes: int) -> datetime:
        return at(hours=12, minutes=minutes)

    rows = [
        make_power_reading(9, from_midnight(-10)),
        make_power_reading(3.6, from_midnight(-10)),
        make_power_reading(-7.2, from_midnight(5)),
    ]
    rows += [
        make_power_reading("?", from_midnight(10)),
        make_power_reading(1.8, from_midnight(65)),
    ]
    quarters = [
        (-15, 600, 3.6, 600.0),
        (0, 600, -1.8, -300.0),
        (60, 600, 1.8, 300.0),
        (75, 900, 1.8, 450.0),
    ]
    expected = [
        (1, from_midnight(minutes), *metrics)
        for minutes, *metrics in [*quarters, (90, 300, 1.8, 150.0)]
    ]
    assert_same_rows(result("resample_quarter_hours", rows), expected)


def test_consolidate_feeds(result):
    noon_prefix = "5/3/2023;12:00:00;"
    later_prefix = "05/03/2023;12:01:00;"
    latest_file_lines = make_line_rows(
        1,
        "head",
        f"{noon_prefix}9;9;9;9;9;9;9",
        f"{noon_prefix}2;0.10;231;?;0;1;",
        f"{noon_prefix}8;8",
    )
    other_file_lines = make_line_rows(
        2, "head", f"{noon_prefix}7;7;7;7;7;7;7", f"{later_prefix}5;;;;;;"
    ) + make_line_rows(3, "head", f"{later_prefix}6;;;;;;")
    files = [
        {"file_id": file_id, "meter_id": 1, "announced_at": at(days=5 - file_id)}
        for file_id in (1, 1, 2)
    ]

    online_readings = [make_reading(voltage="?"), make_reading(meter=2)]
    actual_df = result(
        "consolidate_feeds",
        online_readings,
        export_files=files,
        export_lines=latest_file_lines + other_file_lines,
    )

    expected = [
        (1, START, 1.0, 0.1, 231.0, 4.4, 0.0, 1.0, 17.0, "both", 1),
        (1, at(minutes=1), 5.0, *[None] * 6, "file", 0),
        (2, START, 1.0, 0.1, 230.0, 4.4, 0.0, 1.0, 17.0, "online", 0),
    ]
    assert_same_rows(actual_df, expected)


def test_power_by_time_report(result):
    rows = [
        make_power_reading(1),
        make_power_reading(-3, at(days=1)),
        make_power_reading("?"),
        make_power_reading(5, reading_time=" 12:00:00"),
    ]
    rows += [
        make_power_reading("ERR", reading_time=None),
        make_power_reading(2, reading_time="24:00:00"),
    ]
    expected = [("12:00:00", -1.0), (" 12:00:00", 5.0), (None, None), ("24:00:00", 2.0)]
    assert_same_rows(result("power_by_time_report", rows), expected)


def test_rolling_power_mean(result):
    late_evening = at(minutes=690)
    midnight = at(hours=12)
    morning = at(hours=20)
    within_one_hour = late_evening + timedelta(seconds=3599)
    one_hour_later = late_evening + timedelta(hours=1)
    rows = [
        make_power_reading(2, late_evening),
        make_power_reading(4, late_evening),
        make_power_reading("?", midnight),
        make_power_reading(6, within_one_hour),
    ]
    rows += [
        make_power_reading(10, one_hour_later),
        make_power_reading("?", morning),
        make_power_reading(100, midnight, meter=2),
    ]
    expected = [
        (1, late_evening, 2, 3.0),
        (1, midnight, 2, 3.0),
        (1, within_one_hour, 3, 4.0),
        (1, one_hour_later, 2, 8.0),
    ]
    expected += [(1, morning, 0, None), (2, midnight, 1, 100.0)]
    assert_same_rows(result("rolling_power_mean", rows), expected)


def test_score_all_readings(result):
    rows = [
        make_reading(),
        make_high_load_reading(),
        make_reading(voltage="?"),
        make_reading(reading_date=None),
    ]
    default_outputs = 230.0, 232.25, 233.5, 232.4
    expected = [
        (1, 1, *default_outputs),
        (2, 1, 230.0, 227.0, 228.0, 228.6),
        (4, 1, *default_outputs),
    ]
    assert_same_rows(result("score_all_readings", rows), expected)


def test_value_join_summary(result):
    rows = [
        make_reading(voltage="230.5"),
        make_high_load_reading(voltage="230.500"),
        make_high_load_reading(voltage=231),
        make_power_reading("?", voltage=231),
    ]
    expected = [
        (230.5, 2, Decimal(8), 229.625, 230.75, 230.5),
        (231.0, 1, Decimal(1), 227.0, 228.0, 228.6),
    ]
    assert_same_rows(result("value_join_summary", rows), expected)


def test_error_by_load_band(result):
    rows = [
        make_power_reading(-3),
        make_power_reading(-0.01, voltage=236.4),
        make_power_reading(0.49),
        make_power_reading(0.5),
        make_power_reading(10),
        make_power_reading(50),
    ]
    expected = [
        (-1, 2, -0.8, 3.2, math.sqrt(10.88)),
        (0, 1, 2.4, 2.4, 2.4),
        (1, 1, 2.4, 2.4, 2.4),
    ]
    expected.append((20, 2, -0.6, 0.6, 0.6))
    assert_same_rows(
        result("error_by_load_band", rows)
        .filter("model_kind = 'gbt'")
        .drop("model_kind"),
        expected,
    )


def test_boosting_error_curve(result):
    expected = [(1, 2, math.sqrt(2.5), 1.5), (2, 2, math.sqrt(3.86), 1.9)]
    assert_same_rows(
        result(
            "boosting_error_curve",
            [
                make_reading(),
                make_high_load_reading(),
                make_high_load_reading(voltage=None),
            ],
        ),
        expected,
    )
