"""Check that splits, samples and sketches stay within their error bounds and are independent of partitioning."""

import math
import statistics as plain
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from meterloom.operators import sampling, statistics
from meterloom.operators.cleaning import complete_readings, parse
from meterloom.schema import ACTIVE_POWER, MEASURES
from meterloom.sources.tables import meter_readings
from tests.support import assert_same_rows, make_dataframe, make_reading


@pytest.fixture(scope="module", params=["medium_fleet", "odd_fleet"])
def readings(spark, request):
    return meter_readings(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def typed(readings):
    return parse(
        readings, "meter_id", optional=["reading_ts", "hour_of_day", *MEASURES]
    ).collect()


def test_random_split_is_deterministic_and_proportional_per_meter(readings):
    split_df = sampling.random_split(readings)
    assert split_df.count() == complete_readings(readings).count()
    assert_same_rows(sampling.random_split(readings.repartition(5)), split_df)
    joined_df = split_df.join(readings.select("reading_id", "meter_id"), "reading_id")
    counts_df = joined_df.rollup("meter_id").agg(
        F.count("*"), count_if(split_df.split_name == "train")
    )
    for _, total_count, train_count in counts_df.collect():
        assert abs(train_count - 0.8 * total_count) <= 2.5 * math.sqrt(total_count)


def test_percentiles_are_observed_values_within_rank_error(readings, typed):
    actual = statistics.measure_percentiles(readings).collect()
    assert len(actual) == 99 * len(MEASURES)
    values = {
        name: sorted(row[name] for row in typed if row[name] is not None)
        for name in MEASURES
    }
    for name, percentile, count, value in actual:
        lower_rank = bisect_left(values[name], value)
        upper_rank = bisect_right(values[name], value)
        assert count == len(values[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count
        assert upper_rank >= (percentile / 100 - 0.001) * count


def test_coverage_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    readings, typed
):
    keys_by_period = defaultdict(list)
    for row in typed:
        for period in (f"{row.reading_ts:%Y-%m}", "all") if row.reading_ts else ():
            keys_by_period[period].append((row.meter_id, row.reading_ts))
    actual = statistics.monthly_coverage(readings).collect()
    assert {row.period_label for row in actual} == set(keys_by_period)
    for period, count, distinct_meters, distinct_keys in actual:
        assert count == len(keys_by_period[period])
        assert distinct_meters == pytest.approx(
            len({meter for meter, _ in keys_by_period[period]}), rel=0.03
        )
        assert distinct_keys == pytest.approx(
            len(set(keys_by_period[period])), rel=0.03
        )
    doubled_coverage_df = statistics.monthly_coverage(
        readings.union(readings).repartition(7)
    )
    assert_same_rows(
        doubled_coverage_df,
        [(period, 2 * count, *estimates) for period, count, *estimates in actual],
    )


@pytest.mark.parametrize("readings", ["medium_fleet"], indirect=True)
def test_sampled_load_curve_is_within_standard_error_bounds(readings, typed):
    actual = statistics.sampled_power_by_hour(readings).collect()
    assert_same_rows(statistics.sampled_power_by_hour(readings.repartition(5)), actual)
    for hour, sample_size, mean, standard_error in actual:
        powers = [
            row[ACTIVE_POWER]
            for row in typed
            if row.hour_of_day == hour and row[ACTIVE_POWER] is not None
        ]
        assert abs(sample_size - len(powers) / 10) <= 1.5 * math.sqrt(len(powers))
        assert standard_error == pytest.approx(
            plain.stdev(powers) / math.sqrt(sample_size), rel=0.4
        )
        assert abs(mean - plain.fmean(powers)) <= 5 * standard_error


def test_full_sample_gives_exact_load_curve(readings, typed):
    for hour, sample_size, mean, standard_error in statistics.sampled_power_by_hour(
        readings, share=1
    ).collect():
        powers = [
            row[ACTIVE_POWER]
            for row in typed
            if row.hour_of_day == hour and row[ACTIVE_POWER] is not None
        ]
        assert sample_size == len(powers)
        if sample_size > 1:
            assert (mean, standard_error) == pytest.approx(
                (plain.fmean(powers), plain.stdev(powers) / math.sqrt(sample_size))
            )


def test_sampled_load_curve_includes_hours_without_readings(spark):
    actual_df = statistics.sampled_power_by_hour(
        make_dataframe(spark, [make_reading()]), share=1
    )
    assert_same_rows(
        actual_df,
        [
            (12, 1, 1.0, None),
            *((hour, 0, None, None) for hour in range(24) if hour != 12),
        ],
    )


def test_correlation_is_null_when_measure_is_constant_within_pair(spark):
    rows = [make_reading(voltage=230.1, global_active_power=i / 7) for i in range(99)]
    rows.append(make_reading(voltage=200, global_active_power="?", sub_metering_1=5))
    actual_df = statistics.measure_correlations(
        make_dataframe(spark, rows).repartition(7)
    )
    pairs = {
        (a, b): (count, correlation) for a, b, count, correlation in actual_df.collect()
    }
    assert pairs[ACTIVE_POWER, "voltage"] == (99, None)
    assert pairs["sub_metering_1", "voltage"] == (100, pytest.approx(-1))
