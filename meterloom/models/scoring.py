"""Single-pass predictions and error metrics for any number of models, on batch or streaming DataFrames.

Input readings must be complete: every feature and the voltage must be numeric and non-null.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from meterloom.functions import errors
from meterloom.functions.clock import timestamp_ntz_literal
from meterloom.models.model import MODEL_KINDS, VoltageModel
from meterloom.models.predictor import prepare_scoring
from meterloom.models.store import VERSIONS_AT_ONCE, SavedModel
from meterloom.schema import VOLTAGE
from meterloom.session import SHUFFLE_PARTITIONS_CONF, materialize


class ErrorMetrics(NamedTuple):
    """One model's errors against the measured voltages. The metrics are None if there are no readings."""

    reading_count: int = 0
    bias: float | None = None
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


def prediction_name(kind: str) -> str:
    """Return the prediction column name for a model kind."""
    return f"predicted_voltage_{kind}"


def predict_wide(
    readings: DataFrame, models: Mapping[str, VoltageModel], *keep_cols: str
) -> DataFrame:
    """Return one row per reading with ``keep_cols``, ``actual_voltage`` and a prediction column per model kind."""
    prepared_df, predict = prepare_scoring(readings, list(models.values()))
    prediction_cols = (
        predict(lit(i)).alias(prediction_name(kind)) for i, kind in enumerate(models)
    )
    return prepared_df.select(
        *keep_cols, col(VOLTAGE).alias("actual_voltage"), *prediction_cols
    )


def predict_long(readings: DataFrame, models: Sequence[VoltageModel]) -> DataFrame:
    """Return one row per reading and model, adding the model index (``place``) and its ``prediction``."""
    prepared_df, predict = prepare_scoring(readings, models)
    exploded_df = prepared_df.withColumn(
        "place", explode(sequence(lit(0), lit(len(models) - 1)))
    )
    return exploded_df.select(
        *readings.columns, "place", predict(col("place")).alias("prediction")
    )


def model_kind_from_index(kinds: Sequence[str]) -> Column:
    """Map the model index column ``place`` to ``model_kind``. It is cheaper to group by the index first."""
    return lit(list(kinds))[col("place")].alias("model_kind")


def match_on_voltage(scored_df: DataFrame) -> DataFrame:
    """Join the three prediction sets of a scored *sample* on the measured voltage.

    A voltage that occurs k times produces k**3 rows, so use ``voltage_match_summary`` for larger inputs.
    Duplicate rows are shuffled as a single row with a count. The first model kind is exploded and range-partitioned
    across all tasks, then each task explodes the other two in a deterministic order.
    """
    counts_df = scored_df.groupBy(*scored_df.columns).count()
    entry = struct(*map(prediction_name, MODEL_KINDS), "count")
    voltages = counts_df.groupBy("actual_voltage").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def explode_kind(df: DataFrame, kind: str) -> DataFrame:
        exploded_df = df.withColumn("entry", explode("entries"))
        replicated_df = exploded_df.withColumn(
            "copy", explode(sequence(lit(1), "entry.count"))
        )
        return replicated_df.withColumn(
            prediction_name(kind), col("entry")[prediction_name(kind)]
        )

    keys = ["actual_voltage", "entry", "copy"]
    num_partitions = int(scored_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    sorted_df = (
        explode_kind(voltages, MODEL_KINDS[0])
        .repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    return reduce(explode_kind, MODEL_KINDS[1:], sorted_df).select(
        "actual_voltage", *map(prediction_name, MODEL_KINDS)
    )


def voltage_match_summary(scored_df: DataFrame) -> DataFrame:
    """Compute the row count and mean predictions of ``match_on_voltage`` per voltage, without running the join.

    Each reading appears equally often on each of the join's three sides, so the joined means equal the input means.
    """
    count = F.count("*").cast("decimal(38,0)")
    return scored_df.groupBy("actual_voltage").agg(
        F.count("*").alias("reading_count"),
        (count * count * count).alias("joined_rows"),
        *(
            avg(prediction_name(kind)).alias(f"avg_predicted_{kind}")
            for kind in MODEL_KINDS
        ),
    )


def score_as_of_arrival(
    readings: DataFrame, versions: Iterable[SavedModel], at_once: int = VERSIONS_AT_ONCE
) -> DataFrame:
    """Score each reading with the latest model of each kind saved at or before its ``received_at``.

    Returns one row per reading and kind, with a null model id and prediction if there is no such model.
    ``versions`` must be ordered by save time. They are sent to every task, so the as-of lookup needs no join or
    shuffle. More than ``at_once`` versions are applied in batches, one arrival time range at a time.
    """
    scored_periods, candidates = [], []
    for batch in batched(versions, at_once):
        if candidates:
            is_before_batch = col("received_at") < timestamp_ntz_literal(
                batch[0].saved_at
            )
            scored_periods.append(
                materialize(_score_period(readings.filter(is_before_batch), candidates))
            )
            readings = readings.filter(~is_before_batch)
        latest_by_kind = {version.kind: version for version in candidates}
        candidates = [*latest_by_kind.values(), *batch]
    return reduce(
        DataFrame.unionByName, [*scored_periods, _score_period(readings, candidates)]
    )


def _score_period(readings: DataFrame, versions: Sequence[SavedModel]) -> DataFrame:
    newest_first = versions[::-1]

    def get_as_of_index(kind: str) -> Column:
        candidates = (
            when(col("received_at") >= timestamp_ntz_literal(version.saved_at), i)
            for i, version in enumerate(newest_first)
            if version.kind == kind
        )
        return coalesce(*candidates, lit(None).cast("int"))

    df, predict = prepare_scoring(
        readings, [version.model for version in newest_first] or [VoltageModel()]
    )
    model_ids = lit([version.model_id for version in newest_first]).cast(
        "array<bigint>"
    )
    return df.select(
        "*",
        posexplode(array(*map(get_as_of_index, MODEL_KINDS))).alias("kind", "place"),
    ).select(
        "reading_id",
        lit(list(MODEL_KINDS))[col("kind")].alias("model_kind"),
        get(model_ids, "place").alias("model_id"),
        col(VOLTAGE).alias("actual_voltage"),
        predict(col("place")).alias("predicted_voltage"),
    )


def _errors_by_model_index(
    readings: DataFrame, models: Sequence[VoltageModel], group_cols: Sequence[str]
) -> DataFrame:
    error = col("prediction") - col(VOLTAGE)
    return (
        predict_long(readings, models)
        .groupBy("place", *group_cols)
        .agg(
            F.count("*").alias("reading_count"),
            avg(error).alias("bias"),
            errors.mae(error).alias("mae"),
            errors.rmse(error).alias("rmse"),
            errors.r2(error, col(VOLTAGE)).alias("r2"),
        )
    )


def errors_by(
    readings: DataFrame, models: Mapping[str, VoltageModel], *group_cols: str
) -> DataFrame:
    """Compute count, bias, MAE and RMSE grouped by ``model_kind`` and ``group_cols``."""
    metrics_df = _errors_by_model_index(readings, list(models.values()), group_cols)
    return metrics_df.select(
        model_kind_from_index(models),
        *group_cols,
        "reading_count",
        "bias",
        "mae",
        "rmse",
    )


def evaluate[K: Hashable](
    readings: DataFrame, models: Mapping[K, VoltageModel]
) -> dict[K, ErrorMetrics]:
    """Return each model's error metrics over all ``readings``, using the same keys as ``models``."""
    rows = (
        _errors_by_model_index(readings, list(models.values()), ()).collect()
        if models
        else []
    )
    metrics_by_index = {i: ErrorMetrics(*values) for i, *values in rows}
    return {
        key: metrics_by_index.get(i, ErrorMetrics()) for i, key in enumerate(models)
    }
