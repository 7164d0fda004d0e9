"""Fill missing measures with zero for consumers that cannot handle nulls."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from meterloom.operators.cleaning import parse
from meterloom.schema import MEASURES
from meterloom.session import create_small_dataframe
from meterloom.sources.tables import replace_table


def write_zero_filled(readings: DataFrame, output_dir: str) -> DataFrame:
    """Replace the table ``zero_filled_readings`` and return, per measure, what the filling did to its mean.

    The figures are observed while the table is written, so the readings are parsed once.
    """
    observation = Observation()
    parsed_df = parse(
        readings,
        *(name for name in readings.columns if name not in MEASURES),
        optional=MEASURES
    )
    aggregates = (
        struct(count(m).alias("numbers"), F.sum(m).alias("total")).alias(m)
        for m in MEASURES
    )
    filled_df = parsed_df.observe(
        observation, count("*").alias("rows"), *aggregates
    ).fillna(0.0, list(MEASURES))
    replace_table(
        filled_df.select(*readings.columns), output_dir, "zero_filled_readings"
    )

    metrics, summary_rows = observation.get, []
    for measure in MEASURES:
        row_count, (non_null_count, total) = metrics["rows"], metrics[measure]
        mean_non_null = total / non_null_count if non_null_count else None
        mean_filled = (total or 0.0) / row_count if row_count else None
        summary_rows.append(
            (measure, row_count, row_count - non_null_count, mean_non_null, mean_filled)
        )
    schema = "measure_name string, row_count bigint, filled_count bigint, mean_skipping double, mean_filled double"
    return create_small_dataframe(readings.sparkSession, summary_rows, schema)
