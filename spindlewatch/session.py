"""Helpers for Spark sessions and the shared directory that stores intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.sources.locations import Location

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams rerun the same plans every micro-batch, and the default cache cannot hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap file listing parallelism; by default Spark runs one task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("spindlewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in the session's warehouse."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/spindlewatch-work"
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(Location(spark, shared_dir).new_temporary_folder()[0]))
    return shared_dir


def create_work_dir_with_cleanup(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    """Create a work directory and return its path and a callback to delete it early."""
    work_dir, cleanup = Location(spark, get_shared_dir(spark)).new_temporary_folder()
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return str(work_dir), cleanup


def create_work_dir(spark: SparkSession) -> str:
    """Create a work directory under the shared directory, kept until the application exits."""
    return create_work_dir_with_cleanup(spark)[0]


@contextmanager
def short_lived_work() -> Iterator[None]:
    """Delete the work directories created in a `with` block or decorated function on exit.

    Use this for a micro-batch, or for a job whose result does not depend on its intermediate tables.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    This avoids recomputation across actions, survives executor loss and gives Spark accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """
    path = f"{create_work_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan across all cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], columns: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. Missing keys become null and extra keys are ignored."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
