"""Helpers for joining results back to documents that may have arbitrary extra columns and null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def text_key() -> Column:
    """Build a join key from the document id and text hash. Unlike the id alone, it is null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def wrap_documents(docs: DataFrame, *helper_columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct alongside ``helper_columns`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *helper_columns)


def unwrap_documents(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``wrap_documents``. Each result replaces the column of the same name, or is appended if there is none."""
    names = wrapped_df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    return wrapped_df.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )
