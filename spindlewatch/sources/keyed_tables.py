"""Tables maintained by streaming upserts, with one current row per key."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlewatch.schemas import BIGINT, BOOLEAN, schema
from spindlewatch.session import materialize
from spindlewatch.sources.tables import Table


class KeyedTable:
    """Merge-on-read upserts on top of a `Table`. The key must determine the partition.

    Each update appends the changed rows with an increasing version, so write volume is independent
    of table size. Readers select the latest version of each key. Partitions that accumulate many
    files are periodically compacted to drop superseded rows.
    """

    FILES_BEFORE_COMPACTION = 50

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        partition_col: str | None = None,
    ):
        self.columns = columns
        self.key = list(key)
        self.values = [name for name in columns.names if name not in key]
        self.versions = Table(
            spark,
            path,
            schema(columns, version=BIGINT, withdrawn=BOOLEAN),
            partition_col,
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in `matching`."""
        versions_df = self.versions.read(partitions)
        if matching is not None:
            versions_df = versions_df.join(matching, matching.columns, "left_semi")
        # Group by a struct to shuffle on the full key, even after a join on a skewed subset of it.
        latest_df = versions_df.groupBy(F.struct(*self.key).alias("_key")).agg(
            *[
                F.max_by(name, "version").alias(name)
                for name in (*self.values, "withdrawn")
            ]
        )
        return (
            latest_df.filter("not withdrawn")
            .select("*", "_key.*")
            .select(*self.columns.names)
        )

    def accumulate(
        self, partial_df: DataFrame, sum_cols: Collection[str], version: int
    ) -> None:
        """Merge partial aggregates into the table, using sum for `sum_cols` and max for the rest."""
        table = self.versions.recover()
        df = partial_df.select(*self.columns.names)
        if not table.is_empty():
            df = materialize(df)
            partitions = table.partitions_of(df) if table.partition else None
            df = df.unionByName(self.read(partitions, matching=df.select(*self.key)))
        agg_exprs = [
            (F.sum if name in sum_cols else F.max)(name).alias(name)
            for name in self.values
        ]
        self.upsert(df.groupBy(*self.key).agg(*agg_exprs), version)

    def upsert(
        self, df: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key. Repeating a version is a no-op.

        `replacing` holds the existing rows that `df` recomputes. Unchanged rows are skipped,
        and keys that are missing from `df` get a tombstone (`withdrawn`).
        """
        if replacing is None or self.versions.is_empty():
            changes_df = df.withColumn("withdrawn", F.lit(False))
        else:
            row_struct = F.struct(*self.columns.names)
            new_df = df.select(*self.key, row_struct.alias("new"))
            old_df = replacing.select(*self.key, row_struct.alias("old"))
            changes_df = (
                new_df.join(old_df, self.key, "full")
                .filter(~F.col("new").eqNullSafe(F.col("old")))
                .select(
                    F.coalesce("new", "old").alias("row"),
                    F.isnull("new").alias("withdrawn"),
                )
                .select("row.*", "withdrawn")
            )
        self.versions.append(
            changes_df.withColumn("version", F.lit(version)), f"version-{version}"
        )
        if (version + 1) % self.FILES_BEFORE_COMPACTION == 0:
            self._compact(version)

    def _compact(self, version: int) -> None:
        table, to_compact = self.versions, None
        if table.partition:
            min_files = self.FILES_BEFORE_COMPACTION
            to_compact = [
                name
                for name in table.partitions()
                if table.file_count(name) >= min_files
            ]
        metadata_cols = {"version": F.lit(version), "withdrawn": F.lit(False)}
        table.replace(
            self.read(to_compact).withColumns(metadata_cols),
            to_compact,
            f"compaction-{version}",
        )
