"""Shared streaming utilities: the file source, triggers and idempotent upserts."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterloom.schema import TABLE_SCHEMAS
from meterloom.session import SHUFFLE_PARTITIONS_CONF, setting
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.snapshots import SnapshotTable

# A backlog is processed in separately committed micro-batches, each sized to keep all cores busy for minutes.
BATCH_BYTES_PER_CORE = 1024**3
MIN_BATCH_BYTES = 64 * 1024**3

# By default Spark silently ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"

STATE_PARTITIONS_CONF = "spark.meterloom.statePartitions"
MIN_STATE_PARTITIONS = 16


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str = "meter_readings",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of ``table``, regardless of file age."""
    if HadoopFileSystem(spark).is_file(path):
        # The file source requires a directory or glob, so convert a single file to a glob with one match.
        parent_dir, name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{name}}}")
    batch_bytes = max(
        spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE, MIN_BATCH_BYTES
    )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(path)


def build_stream_writer(
    stream_df: DataFrame, output_dir: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``<output_dir>/checkpoints/<name>``.

    It triggers every ``interval``, such as ``"1 minute"``. Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    ).trigger(**trigger)


def start_upsert_stream(
    agg_df: DataFrame,
    table: SnapshotTable,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated groups into ``table``. Replaying a batch is idempotent.

    The state partition count is fixed when a query first starts, and every batch commits that many state files, so
    a shuffle partition count sized for the full history is unsuitable. ``STATE_PARTITIONS_CONF`` sets the count;
    by default, the shuffle partition count is capped based on the available cores.
    """
    spark = agg_df.sparkSession
    writer = build_stream_writer(agg_df, output_dir, name, interval).outputMode(
        "update"
    )
    partition_cap = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_CONF,
        str(min(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), partition_cap)),
    )
    with setting(spark, SHUFFLE_PARTITIONS_CONF, num_partitions):
        return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
