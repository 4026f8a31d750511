"""The prediction log: one row per scored reading, partitioned by UTC date."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spindlewatch.functions.times import utc_day
from spindlewatch.operators.cleaning import conform_log, null_missing
from spindlewatch.schemas import BIGINT, DATE, INT, LOG_SCHEMA, STRING, schema
from spindlewatch.sources.locations import Location
from spindlewatch.sources.tables import FEED_DIR, Table

# Natural key of a scored record, in both the log and the topic.
RECORD_KEY = ("timestamp_utc", "machine_id", "product_id")

# Optional lineage columns. They read as null for rows written without them.
LINEAGE_SCHEMA = schema(
    udi=BIGINT,
    message_id=BIGINT,
    write_id=BIGINT,
    attempt=INT,
    row_no=INT,
    repair_action=STRING,
)
_ORIGIN_SCHEMA = schema(LINEAGE_SCHEMA, copies=BIGINT)
# A compacted row represents `copies` rows. If their lineage differs, `origins` preserves it.
STORED_LOG_SCHEMA = schema(
    LOG_SCHEMA, _ORIGIN_SCHEMA, origins=ArrayType(_ORIGIN_SCHEMA), log_date=DATE
)


class StoredLog(Table):
    """The log with its lineage columns, plus a feed that receives each record once, on insert.

    Streams read the feed, whose files are immutable. Partitions can therefore be compacted,
    repaired or backfilled while a stream runs, and the stream sees each record exactly once
    regardless of lag. Later updates to a record's values are not published to the feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_LOG_SCHEMA, "log_date")
        self.feed = self.root / FEED_DIR

    def _keys(self, partitions: Collection[str], key_col: str) -> DataFrame:
        origin_keys_df = self.read(partitions).select(
            F.explode(F.col("origins")[key_col])
        )
        return super()._keys(partitions, key_col).union(origin_keys_df)

    def _commit(self, staging_dir: Location, replaces: list[str]) -> None:
        feed_dfs = self._new_records(staging_dir / "new", replaces)
        if self.is_empty():
            self.feed.make()
        elif not self.feed.exists():
            # The log was created by an external writer, so bootstrap the feed with all existing rows.
            feed_dfs.append(self.read())
        if feed_dfs:
            reduce(DataFrame.unionByName, feed_dfs).select(
                *LOG_SCHEMA.names
            ).write.parquet(str(staging_dir / "feed"))
        super()._commit(staging_dir, replaces)

    def _new_records(self, data_dir: Location, replaces: list[str]) -> list[DataFrame]:
        """Return any staged rows whose record key is not in the partitions being replaced."""
        if not data_dir.names():
            return []
        staged_df = self._reader().load(str(data_dir))
        if not replaces:
            return [staged_df]
        if (uncompacted_df := staged_df.filter(F.isnull("copies"))).isEmpty():
            return []
        # A struct join key makes the comparison of machine and product IDs null-safe.
        join_key = F.struct(*RECORD_KEY).alias("record")
        existing_df = self.read([name.partition("=")[2] for name in replaces]).select(
            join_key
        )
        return [
            uncompacted_df.select("*", join_key)
            .join(existing_df, "record", "left_anti")
            .drop("record")
        ]


def log_table(spark: SparkSession, path: str) -> StoredLog:
    """Return the log table, including lineage columns, for use by maintenance jobs."""
    return StoredLog(spark, path)


def merge_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate stored rows on the twelve log columns, preserving row counts and lineage."""
    copies = F.coalesce("copies", F.lit(1)).alias("copies")
    has_lineage = F.greatest(*map(F.isnotnull, LINEAGE_SCHEMA.names))
    origins = F.sort_array(
        F.collect_list(F.when(has_lineage, F.struct(*LINEAGE_SCHEMA.names, copies)))
    )
    grouped = explode_origins(df).groupBy(*LOG_SCHEMA.names, "log_date")
    first_origin = F.get("origins", 0)
    same_lineage = first_origin.isNull() | (first_origin["copies"] == F.col("copies"))
    lineage_cols = {
        name: F.when(same_lineage, first_origin[name]) for name in LINEAGE_SCHEMA.names
    }
    return grouped.agg(
        F.sum(copies).alias("copies"), origins.alias("origins")
    ).withColumns({**lineage_cols, "origins": F.when(~same_lineage, F.col("origins"))})


def explode_origins(df: DataFrame) -> DataFrame:
    """Explode each compacted row into one row per origin, keeping all other rows."""
    lineage_count = F.aggregate(
        "origins.copies", F.lit(0).cast(BIGINT), lambda acc, n: acc + n
    )
    remaining_count = F.col("copies") - F.zeroifnull(lineage_count)
    row_origin = F.array(
        F.struct(*LINEAGE_SCHEMA.names, remaining_count.alias("copies"))
    )
    exploded_df = df.withColumn(
        "origin", F.explode(F.coalesce(F.concat("origins", row_origin), row_origin))
    )
    copies = F.col("origin.copies")
    # Mark an exploded single-copy row as uncompacted so the next compaction includes its partition.
    is_exploded_single = F.isnotnull("origins") & (copies == 1)
    lineage_cols = {
        name: F.coalesce(name, F.col("origin")[name]) for name in LINEAGE_SCHEMA.names
    }
    null_origins = F.lit(None).cast(STORED_LOG_SCHEMA["origins"].dataType)
    return (
        exploded_df.filter(~copies.eqNullSafe(0))
        .withColumns(
            {
                **lineage_cols,
                "copies": F.when(~is_exploded_single, copies),
                "origins": null_origins,
            }
        )
        .drop("origin")
    )


def with_log_date(df: DataFrame) -> DataFrame:
    """Add the `log_date` partition column."""
    return df.withColumn("log_date", utc_day(F.col("timestamp_utc")))


def append_log(df: DataFrame, path: str, write_id: str) -> None:
    """Conform scored rows to the log schema and append them. Idempotent per `write_id`."""
    log_table(df.sparkSession, path).append(with_log_date(conform_log(df)), write_id)


def read_log_tail(spark: SparkSession, path: str, num_rows: int) -> DataFrame:
    """Read just enough recent date partitions to include the latest `num_rows` rows."""
    table = log_table(spark, path)
    for day in reversed(table.partitions()):
        num_rows -= table.read([day]).limit(num_rows).count()
        if not num_rows:
            return read_log(spark, path, since=datetime.fromisoformat(day))
    return read_log(spark, path)


def read_log(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    above: float | None = None,
) -> DataFrame:
    """Read the twelve log columns from date partitions, unpartitioned Parquet files, or both.

    `since` drops earlier rows and prunes their partitions; a naive datetime is treated as UTC.
    `above` keeps only higher failure probabilities, using a predicate pushed down to Parquet.
    """
    root = Location(spark, path).require("prediction log")
    if since is not None:
        since = since.astimezone(UTC) if since.tzinfo else since.replace(tzinfo=UTC)
    table = log_table(spark, path)
    days = table.partitions()
    if days or table.is_empty():
        selected_days = [
            day for day in days if since is None or day >= str(since.date())
        ]
        df = table.read(selected_days).select(*LOG_SCHEMA.names)
        if unpartitioned_paths := [
            str(root / name)
            for name in root.names()
            if not name.startswith("log_date=")
        ]:
            df = df.union(
                spark.read.schema(LOG_SCHEMA)
                .parquet(*unpartitioned_paths)
                .select(*LOG_SCHEMA.names)
            )
    else:
        df = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_SCHEMA.names)
    if since is not None:
        df = df.filter(F.col("timestamp_utc") >= since)
    if above is not None:
        probability = F.col("ml_failure_probability")
        df = df.filter((probability > above) & (probability < float("inf")))
    return null_missing(df)
