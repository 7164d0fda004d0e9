"""Deterministic train/test splits and samples, reproducible across runs and executor counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from meterloom.functions import draws
from meterloom.operators.cleaning import complete_readings
from meterloom.operators.ranking import top_n_per_meter
from meterloom.schema import FEATURES, VOLTAGE

SAMPLE_SIZE = 500


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train").alias("split_name")


def split_train_test(
    df: DataFrame, *extra_cols: str, key: str = "reading_id"
) -> DataFrame:
    """Return complete readings with a ``held_out`` flag marking the 20% test set, chosen by hashing ``key``."""
    return complete_readings(df, *extra_cols, draws.is_held_out(key).alias("held_out"))


def feature_table(df: DataFrame) -> DataFrame:
    """Build model input for any trainer: a feature array, the voltage label and the 80/20 split assignment."""
    return split_train_test(df, "reading_id").select(
        "reading_id",
        array(*FEATURES).alias("features"),
        VOLTAGE,
        _split_name(col("held_out")),
    )


def random_split(
    df: DataFrame, train_fraction: float = draws.TRAIN_PERCENT / 100
) -> DataFrame:
    """Assign each complete reading to ``train`` with probability ``train_fraction``, otherwise to ``test``."""
    is_test = draws.uniform("reading_id") >= train_fraction
    return complete_readings(df, "reading_id").select(
        "reading_id", VOLTAGE, _split_name(is_test)
    )


def sample_complete(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, *extra_cols: str
) -> DataFrame:
    """Sample approximately ``size`` complete readings by hashing ``key``, or return all if there are fewer."""
    fraction = size / max(complete_readings(df).count(), 1)
    return complete_readings(
        df.filter(draws.hash_key(key) / draws.HASH_RANGE < fraction), *extra_cols
    )


def _sampling_candidates(df: DataFrame) -> DataFrame:
    return complete_readings(
        df, "reading_id", "meter_id", draws.digest("reading_id").alias("digest")
    )


def sample_fixed_size(df: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``size`` complete readings with the smallest id hashes fleet-wide, or all if there are fewer."""
    sample_df = _sampling_candidates(df).orderBy("digest", "reading_id").limit(size)
    return sample_df.select("reading_id", "meter_id", *FEATURES, VOLTAGE)


def sample_per_meter(df: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample exactly ``size`` complete readings per meter, or all if it has fewer, ranked by reading id hash."""
    sample_df = top_n_per_meter(
        _sampling_candidates(df), col("digest"), size, rank="sample_rank", source=df
    )
    return sample_df.select("reading_id", "meter_id", "sample_rank", *FEATURES, VOLTAGE)
