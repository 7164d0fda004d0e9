"""Check that skew-handling operators return the same results as their naive equivalents."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from meterloom.functions.draws import random_bucket
from meterloom.operators import lookup, skew
from meterloom.operators.ranking import top_n_per_meter
from meterloom.plans import sql
from meterloom.plans.catalog import QUERIES
from meterloom.session import create_small_dataframe
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(600).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 200)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_lookup_join_matches_regular_join(spark, hot_rows, as_if_huge, how):
    lookup_df = spark.range(0, 300, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("payload")
    )
    assert_same_rows(
        lookup.lookup_join(hot_rows, lookup_df, ["key"], spread_by="id", how=how),
        hot_rows.join(lookup_df, "key", how),
    )


def test_salting_splits_hot_key_without_replicating_other_keys(hot_rows, as_if_huge):
    key_counts_df = hot_rows.groupBy("key").count()
    hot_keys_df = skew.find_hot_keys(key_counts_df)
    assert (
        skew.add_salt(hot_rows, hot_keys_df, "id")
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 15
    )
    assert (
        skew.replicate_for_salts(key_counts_df, hot_keys_df).filter("key <> 0").count()
        == key_counts_df.count() - 1
    )


def test_salting_distributes_sampled_rows_evenly(spark):
    sampled_df = (
        spark.range(80_000)
        .filter(random_bucket("id", 8) == 0)
        .withColumn("key", lit(0))
    )
    hot_keys_df = create_small_dataframe(spark, [(0, 8)], "key int, salts bigint")
    salt_counts = [
        count
        for _, count in skew.add_salt(sampled_df, hot_keys_df, "id")
        .groupBy("salt")
        .count()
        .collect()
    ]
    assert salt_counts == pytest.approx([1250] * 8, rel=0.15)


@pytest.mark.parametrize(
    "name",
    [
        "fill_from_hourly_profile",
        "unusual_load_readings",
        "interpolate_missing_voltage",
        "ingest_export_files",
        "repeated_export_files",
        "merge_corrections",
        "sample_per_meter",
        "worst_predictions",
    ],
)
def test_queries_match_reference_sql_without_broadcast_joins(
    spark, odd_fleet, as_if_huge, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_fleet),
        run_sql(odd_fleet, sql.load_statements()[name])[1],
    )


def test_top_n_per_meter_ranks_across_all_salts(spark, as_if_huge):
    rng = random.Random(3)
    rows = [
        (rng.getrandbits(40), rng.choice([1, 1, 1, 2]), rng.randrange(50))
        for _ in range(3000)
    ] + [(0, 3, 1)]
    readings_df = create_small_dataframe(
        spark, rows, "reading_id bigint, meter_id bigint, score int"
    )
    expected = [
        (*row, rank)
        for meter_id in (1, 2, 3)
        for rank, row in enumerate(
            sorted((r for r in rows if r[1] == meter_id), key=lambda r: (-r[2], r[0]))[
                :7
            ],
            1,
        )
    ]
    assert_same_rows(
        top_n_per_meter(
            readings_df, desc("score"), 7, rank="place", source=readings_df
        ),
        expected,
    )


@pytest.fixture
def series():
    rng = random.Random(5)
    return {
        "smooth": [rng.gauss(0, 1) for _ in range(2000)],
        "a third alike": [
            0.0 if rng.random() < 0.34 else rng.expovariate(1) for _ in range(2000)
        ],
        "wild": [rng.gauss(230, 1) for _ in range(500)] + [-1.7e308, 1.7e308, 1e150],
        "tiny": [5e-324 * rng.randrange(9) for _ in range(50)],
        "single": [4.0],
    }


def make_value_counts(spark, series):
    rows = [(name, value, 1) for name, values in series.items() for value in values]
    return create_small_dataframe(
        spark, rows, "series string, value double, count bigint"
    )
