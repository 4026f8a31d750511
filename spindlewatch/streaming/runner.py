"""Shared streaming utilities: file sources, trigger configuration and micro-batch IDs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from spindlewatch.operators.cleaning import null_missing
from spindlewatch.schemas import LOG_SCHEMA
from spindlewatch.session import short_lived_work
from spindlewatch.sources.locations import Location
from spindlewatch.sources.log import log_table

_UNLIMITED_FILE_AGE_DAYS = 36_500


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and file source settings for a stream.

    Without `interval_seconds`, the stream processes all available files and then stops. Each
    micro-batch is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`.

    A stream tracks every file it has read. `remember_days` sets `maxFileAge` to track only files
    modified within that many days of the newest. Files are read oldest first, so no backlog is
    skipped, but set it only if no file can arrive with a modification time older than that.
    """

    interval_seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30
    remember_days: int | None = None


class MicroBatch(NamedTuple):
    """A micro-batch whose `number` and `write_id` stay the same when it is replayed after a restart."""

    rows: DataFrame
    number: int
    write_id: str


def build_file_stream_reader(
    spark: SparkSession, config: StreamConfig
) -> DataStreamReader:
    """Build a rate-limited file stream reader with no file age limit unless `config` sets one."""
    reader = spark.readStream.option(
        "maxFileAge", f"{config.remember_days or _UNLIMITED_FILE_AGE_DAYS}d"
    )
    if config.files_per_batch:
        return reader.option("maxFilesPerTrigger", config.files_per_batch)
    return reader.option("maxBytesPerTrigger", config.bytes_per_batch)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, config: StreamConfig
) -> DataFrame:
    """Stream the Parquet files at `path`, normalizing missing numeric values to null."""
    Location(spark, path).require("input table")
    return _read_parquet_stream(spark, path, schema, config)


def read_log_stream(spark: SparkSession, path: str, config: StreamConfig) -> DataFrame:
    """Stream each prediction log row once, from the log table's feed or from plain Parquet files."""
    log = log_table(spark, path)
    log.root.require("prediction log")
    if not log.is_empty() and not log.partitions():
        return _read_parquet_stream(spark, path, LOG_SCHEMA, config)
    if not log.is_empty() and not log.feed.exists():
        # A date-partitioned log from an external writer has no feed yet; an empty append initializes it.
        log.append(log.read([]), "start-feed")
    return _read_parquet_stream(
        spark, f"{log.root}/{{{log.feed.name},*.parquet}}", LOG_SCHEMA, config
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint_path: str,
    config: StreamConfig,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
    maintains: str | None = None,
) -> StreamingQuery:
    """Start a streaming query. The output of `transform_batch` is cached while `process_batch` runs.

    The table at the `maintains` path is tied to this query's checkpoint. Any other query, or the
    same one with a new checkpoint, is rejected because it would double-count rows.
    """

    def run_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if maintains:
            _claim_table_ownership(Location(df.sparkSession, maintains), query_id)
        if transform_batch:
            df = transform_batch(df).persist()
        try:
            with short_lived_work():
                process_batch(MicroBatch(df, batch_id, f"{query_id}-{batch_id}"))
        finally:
            df.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    if config.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.interval_seconds} seconds")
    return writer.start(checkpointLocation=checkpoint_path)


def _read_parquet_stream(
    spark: SparkSession, path_glob: str, schema: StructType, config: StreamConfig
) -> DataFrame:
    reader = (
        build_file_stream_reader(spark, config)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return null_missing(reader.parquet(path_glob))


def _claim_table_ownership(table_root: Location, query_id: str) -> None:
    owner_file = table_root / "_stream_id"
    if not owner_file.exists():
        owner_file.write_text(query_id)
    elif owner_file.read_text() != query_id:
        raise ValueError(f"{table_root} belongs to a stream with another checkpoint")
