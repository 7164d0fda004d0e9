"""SparkSession setup, the shared working directory, and checkpointing and caching helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 * 1024**2
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
OUTPUT_ROOT_CONF = "spark.meterloom.output.dir"

_FILE_OPEN_COST_BYTES = 32 * 1024
_CONF_LOCK = threading.RLock()


def build_session(
    app_name: str = "meterloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Master, memory and shuffle partitions come from the cluster config."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="meterloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the root configured by ``OUTPUT_ROOT_CONF``.

    If neither is set, the caller only needs the returned rows, so output goes under the shared scratch directory.
    """
    if chosen:
        return chosen
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or get_shared_dir(spark)
    return f"{root.rstrip('/')}/meterloom-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. A lock serializes threads, so the original value is always restored."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read hundreds or thousands of small files per task.

    By default Spark launches one listing task per path and adds a 4 MB open cost per file when packing files into
    partitions. For exports of a few kilobytes, the task overhead far exceeds the read time.
    """
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.files.openCostInBytes", str(_FILE_OPEN_COST_BYTES)),
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
    ):
        yield


def fits_broadcast(rows: int, row_bytes: int) -> bool:
    """Return whether ``rows`` rows of at most ``row_bytes`` bytes each fit within the broadcast threshold."""
    return rows * row_bytes <= BROADCAST_BYTES


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[K: Hashable, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently and return their results under the same keys."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
