"""Partition expressions for stored tables, which are rewritten at partition granularity."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat_ws

from meterloom.functions.clock import period_label
from meterloom.functions.draws import random_bucket

# Number of meter buckets per day. About one bucket per gigabyte of daily readings works well.
METER_BUCKETS_CONF = "spark.meterloom.meterBuckets"

_MIN_BUCKETS_WITHOUT_PERIOD = 8


def period_and_meter_partition(
    spark: SparkSession, timestamp_col: str, grain: str = "day"
) -> Column:
    """Build a partition key from the ``day`` or ``month`` of ``timestamp_col`` and the meter bucket."""
    return concat_ws(
        "_",
        period_label(col(timestamp_col), grain),
        random_bucket("meter_id", _get_bucket_count(spark)),
    )


def meter_partition(spark: SparkSession) -> Column:
    """Build a partition key from the meter bucket, for tables with one row per meter."""
    return random_bucket(
        "meter_id", max(_get_bucket_count(spark), _MIN_BUCKETS_WITHOUT_PERIOD)
    )


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(METER_BUCKETS_CONF, "1"))
