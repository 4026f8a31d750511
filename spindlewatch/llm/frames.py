"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.session import create_work_dir_with_cleanup, settings

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A single row can be megabytes, so Parquet must check its buffer size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


class MaterializedTable(NamedTuple):
    """An intermediate table and a cleanup callback to delete it before the application exits."""

    rows: DataFrame
    remove: Callable[[], None]


def materialize(df: DataFrame) -> MaterializedTable:
    """Write `df` to the shared work directory and clean up the shuffle files used to compute it.

    The table survives executor loss, and iterative jobs only need disk for one step at a time.
    """
    spark = df.sparkSession
    work_dir, cleanup = create_work_dir_with_cleanup(spark)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{work_dir}/rows")
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(f"{work_dir}/rows"), cleanup
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into a sorted `spans` array per key.

    The keys must identify a single text, so that its length bounds the group size.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias("spans")
        )
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
