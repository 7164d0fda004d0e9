"""Merge the online feed and the export file feed into a single reading history per meter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from meterloom.operators.cleaning import parse
from meterloom.operators.lookup import lookup_join
from meterloom.operators.versions import KEY, group_by_key
from meterloom.schema import MEASURES, SOURCE_FIELDS
from meterloom.sources.exports import split_data_lines


def merge_feeds(
    readings_df: DataFrame, files_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per meter and timestamp, taking each measure from the online feed if numeric, else from files.

    Each feed is deduplicated by latest arrival or announcement, with ties broken by the highest ids. ``origin`` shows
    which feeds contain the reading, and ``differing_measures`` counts conflicting values. Unannounced files and lines
    without exactly nine fields are dropped. The feeds are unioned and aggregated once, avoiding a join between them.
    """
    announced_df = files_df.select("file_id", "meter_id", "announced_at").distinct()
    fields_df = split_data_lines(
        lookup_join(lines, announced_df, ["file_id"], spread_by="line_no", how="inner")
    )

    def to_versions(df: DataFrame, is_online: bool, *order_cols: str) -> DataFrame:
        rank_cols = [col(name).alias(f"rank_{i}") for i, name in enumerate(order_cols)]
        parsed_df = parse(
            df, "meter_id", *rank_cols, required=["reading_ts"], optional=MEASURES
        )
        version = struct(*(name for name in parsed_df.columns if name not in KEY))
        return parsed_df.select(
            *KEY, lit(is_online).alias("is_online"), version.alias("version")
        )

    online_df = to_versions(
        readings_df, True, "received_at", "reading_id", "reading_id"
    )
    export_df = fields_df.filter(col("field_count") == len(SOURCE_FIELDS))
    latest_df = group_by_key(
        online_df.union(
            to_versions(export_df, False, "announced_at", "file_id", "line_no")
        )
    ).agg(
        F.max(when(col("is_online"), col("version"))).alias("online"),
        F.max(when(~col("is_online"), col("version"))).alias("file"),
    )
    mismatch_flags = (
        when(col(f"online.{name}") != col(f"file.{name}"), 1).otherwise(0)
        for name in MEASURES
    )
    return latest_df.select(
        *KEY,
        *(coalesce(f"online.{name}", f"file.{name}").alias(name) for name in MEASURES),
        when(isnull("file"), "online")
        .when(isnull("online"), "file")
        .otherwise("both")
        .alias("origin"),
        sum(mismatch_flags).alias("differing_measures"),
    )
