"""Fleet-wide statistics: correlations, percentiles, distinct counts and a sampled load curve."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from meterloom.functions.clock import period_label
from meterloom.functions.draws import uniform
from meterloom.operators.cleaning import parse
from meterloom.operators.load import HOURS_OF_DAY
from meterloom.operators.moments import Moments, compute_moments_by_key
from meterloom.schema import ACTIVE_POWER, MEASURES
from meterloom.session import setting, create_small_dataframe

# Sketches keep 2^14 hashes: they are exact up to that cardinality and have a standard error of 0.8% above it.
_SKETCH_BITS = 14


def measure_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over the readings where both are non-null.

    A single pass computes the moments for each null pattern (at most 128), encoded as a bitmask.
    For each pair, the moments of the patterns in which both measures are present are then merged.
    """
    measures = sorted(MEASURES)
    presence_mask = sum(
        when(isnull(name), 0).otherwise(1 << bit) for bit, name in enumerate(measures)
    )
    patterns_df = (
        parse(df, optional=measures).withColumn("present", presence_mask).fillna(0.0)
    )
    # The 28 covariances need more aggregation buffer fields than whole-stage codegen allows by default.
    with setting(df.sparkSession, "spark.sql.codegen.maxFields", "200"):
        moments_by_mask = compute_moments_by_key(patterns_df, "present", measures)
    rows = []
    for i, j in combinations(range(len(measures)), 2):
        pair_mask = 1 << i | 1 << j
        merged = Moments.merge(
            (m for mask, m in moments_by_mask.items() if mask & pair_mask == pair_mask),
            len(measures),
        )
        rows.append((measures[i], measures[j], merged.count, merged.correlation(i, j)))
    schema = "measure_a string, measure_b string, pair_count bigint, correlation double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def measure_percentiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate percentiles 1 to 99 of every measure; each is an observed value within ``rank_error`` of its rank."""
    probabilities = lit([percent / 100 for percent in range(1, 100)])
    # Spark's sketch has a rank error of at most 1 / accuracy; the factor of 4 allows for rounding during merges.
    accuracy = math.ceil(4 / rank_error)

    def summarize(measure: str) -> Column:
        percentiles = percentile_approx(measure, probabilities, accuracy).alias("cuts")
        return struct(
            lit(measure).alias("measure_name"),
            count(measure).alias("value_count"),
            percentiles,
        )

    summary_df = parse(df, optional=MEASURES).agg(
        array(*map(summarize, MEASURES)).alias("summaries")
    )
    long_df = summary_df.select(inline("summaries")).select(
        "*", posexplode("cuts").alias("place", "approx_value")
    )
    return long_df.select(
        "measure_name",
        (col("place") + 1).alias("percentile_no"),
        "value_count",
        "approx_value",
    )


def monthly_coverage(df: DataFrame) -> DataFrame:
    """Count readings and estimate distinct meters and (meter, timestamp) pairs, per month and over ``all`` months.

    A theta sketch retains the smallest hashes, so its estimate is unaffected by duplicates and
    row order, and the monthly sketches merge into the overall one without another pass.
    """
    monthly_df = (
        parse(df, "meter_id", required=["reading_ts"])
        .groupBy(trunc(col("reading_ts").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg("meter_id", _SKETCH_BITS).alias("meters"),
            theta_sketch_agg(xxhash64("meter_id", "reading_ts"), _SKETCH_BITS).alias(
                "moments"
            ),
        )
    )
    labels = array(period_label(col("month"), "month"), lit("all"))
    zero_total_df = create_small_dataframe(
        df.sparkSession, [("all", 0)], "period_label string, readings bigint"
    )
    return (
        monthly_df.withColumn("period_label", explode(labels))
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(
            F.sum("readings").alias("reading_count"),
            theta_sketch_estimate(theta_union_agg("meters", _SKETCH_BITS)).alias(
                "approx_meters"
            ),
            theta_sketch_estimate(theta_union_agg("moments", _SKETCH_BITS)).alias(
                "approx_moments"
            ),
        )
    )


def sampled_power_by_hour(df: DataFrame, share: float = 0.1) -> DataFrame:
    """Estimate mean active power and its standard error for all 24 hours, using sampling fraction ``share``.

    Readings are sampled before parsing, because parsing dominates the run time.
    """
    sample_df = parse(
        df.filter(uniform("reading_id") < share), required=["hour_of_day", ACTIVE_POWER]
    )
    all_hours_df = create_small_dataframe(
        df.sparkSession, [(hour,) for hour in HOURS_OF_DAY], "hour_of_day int"
    )
    sample_size = count(ACTIVE_POWER)
    return (
        sample_df.unionByName(all_hours_df, allowMissingColumns=True)
        .groupBy("hour_of_day")
        .agg(
            sample_size.alias("sample_rows"),
            avg(ACTIVE_POWER).alias("approx_power"),
            when(sample_size > 1, stddev_samp(ACTIVE_POWER) / sqrt(sample_size)).alias(
                "standard_error"
            ),
        )
    )
