"""Timeline tests for window boundary cases: hour boundaries, midnight and days without data."""

from collections import Counter
from datetime import datetime, timedelta

from meterloom.operators import timeline
from tests.support import assert_same_rows, make_dataframe, make_reading

MIDNIGHT = datetime(2024, 1, 1)


def at(minutes: float = 0, days: int = 0) -> datetime:
    return MIDNIGHT + timedelta(days=days, minutes=minutes)


def test_rolling_window_spans_midnight_and_excludes_lower_bound(spark):
    powers = [(-40, 1), (-39, 2), (-39, 4), (20, "?"), (21, 8), (200, "?")]
    actual_df = timeline.rolling_power(
        make_dataframe(
            spark, [make_reading(at(m), global_active_power=p) for m, p in powers]
        )
    )
    expected = [
        (-40, 1, 1.0),
        (-39, 3, 7 / 3),
        (20, 2, 3.0),
        (21, 1, 8.0),
        (200, 0, None),
    ]
    assert_same_rows(
        actual_df, [(1, at(minute), count, mean) for minute, count, mean in expected]
    )


def test_outlier_does_not_affect_rolling_power_after_leaving_window(spark):
    powers = [(5, "1e300"), (70, 1.5), (80, 2.5)]
    actual_df = timeline.rolling_power(
        make_dataframe(
            spark, [make_reading(at(m), global_active_power=p) for m, p in powers]
        )
    )
    assert [row.rolling_power for row in sorted(actual_df.collect())] == [
        1e300,
        1.5,
        2.0,
    ]


def test_rolling_power_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(timeline, "_READINGS_PER_TASK", 40, raising=False)
    rows = [
        make_reading(at(days=day), global_active_power=power)
        for day in range(400)
        for power in (1, 2, 6)
    ]
    actual_df = timeline.rolling_power(
        make_dataframe(spark, rows).repartition(3)
    ).selectExpr("*", "spark_partition_id() AS task")
    actual_rows = actual_df.collect()
    assert_same_rows(
        [row[:4] for row in actual_rows],
        [(1, at(days=day), 3, 3.0) for day in range(400)],
    )
    assert max(Counter(row.task for row in actual_rows).values()) <= 40


def test_reporting_gaps_span_days_with_only_placeholders(spark):
    valid_times = [at(-70), at(-10), at(5, days=3), at(66, days=3)]
    placeholder_times = [
        at(-500),
        at(-10),
        at(-5),
        at(days=1),
        at(days=1),
        at(days=3),
        at(days=9),
    ]
    rows = [make_reading(ts) for ts in valid_times] + [
        make_reading(ts, global_active_power="?") for ts in placeholder_times
    ]
    expected = [
        (1, valid_times[1], valid_times[2], 3 * 86400 + 900, 4),
        (1, valid_times[2], valid_times[3], 3660, 0),
    ]
    assert_same_rows(
        timeline.find_reporting_gaps(make_dataframe(spark, rows)), expected
    )


def test_interpolation_only_fills_gaps_up_to_one_hour(spark):
    voltages = [
        (-45, 228),
        (-45, 232),
        (15, 234),
        (76, 240),
        (0, "?"),
        (15, "?"),
        (30, "?"),
        (-90, "?"),
    ]
    actual_df = timeline.interpolate_voltage(
        make_dataframe(spark, [make_reading(at(m), voltage=v) for m, v in voltages])
    )
    expected = [
        (5, 1, at(0), at(-45), at(15), 233.0),
        (6, 1, at(15), at(15), at(15), 234.0),
        (7, 1, at(30), at(15), at(76), None),
        (8, 1, at(-90), None, at(-45), None),
    ]
    assert_same_rows(actual_df, expected)


def test_voltage_excursion_can_span_multiple_days(spark):
    rows = [
        make_reading(at(minute), voltage=200 - (minute == 600))
        for minute in range(-60, 3000, 30)
    ]
    rows.append(make_reading(at(10), voltage="?"))
    assert_same_rows(
        timeline.find_voltage_excursions(make_dataframe(spark, rows)),
        [(1, at(-60), at(2970), "low", 102, 199.0)],
    )


def test_normal_voltage_on_either_side_of_midnight_ends_excursion(spark):
    voltages_by_meter = {
        1: [(-2, 260), (-1, 230), (1, 261)],
        2: [(-2, 260), (0, 253), (1, 261)],
    }
    rows = [
        make_reading(at(m), meter, voltage=v)
        for meter, voltages in voltages_by_meter.items()
        for m, v in voltages
    ]
    expected = [
        (meter, at(m), at(m), "high", 1, v)
        for meter in voltages_by_meter
        for m, v in ((-2, 260.0), (1, 261.0))
    ]
    assert_same_rows(
        timeline.find_voltage_excursions(make_dataframe(spark, rows)), expected
    )
