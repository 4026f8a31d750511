"""Plain Parquet tables with idempotent, recoverable writes.

Spark's append duplicates rows on retry, and an interrupted overwrite can lose a partition. To
avoid both, each write goes to a hidden staging directory inside the table and is committed with
a manifest before its files move into place. The next writer completes any interrupted commit.
A completed write leaves a directory in `_history/` that acts as its commit marker and retains the
files it replaced. Nothing is ever deleted; `replaced_files` lists the files that are obsolete.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlewatch.session import create_small_df
from spindlewatch.sources.locations import Location

MAX_ROWS_PER_FILE = 5_000_000
# A write may also stage files for this directory, from which streams read newly inserted rows.
FEED_DIR = "_feed"

_APPENDING = "_appending"
_REPLACING = "_replacing"
_HISTORY = "_history"
_REPLACE_MANIFEST_FILE = "replaces.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PARALLEL_MOVES = 32


def stripe_id(id_col: Column | str) -> Column:
    """Assign blocks of 2^16 sequential IDs to 4,096 partitions in round-robin order.

    Nearby IDs span few partitions, so a job only needs to read or rewrite those.
    """
    return F.pmod(F.shiftright(id_col, 16), 4096).cast("int")


class Table:
    """A directory-backed table, optionally partitioned by one column.

    Concurrent appends are supported, but replacing rows requires exclusive access to the table.
    Partitions are identified by their string value, such as "2025-03-03".
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition_col: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.columns = columns.toNullable()
        self.partition = partition_col
        self.file_format = file_format

    def is_empty(self) -> bool:
        return not self._contents()

    def partitions(self) -> list[str]:
        """Return the existing partition values in lexicographic order."""
        entries = (name for _, names in self._contents() for name in names)
        return sorted(
            {
                _partition_value(name)
                for name in entries
                if name.startswith(f"{self.partition}=")
            }
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return sorted(
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        )

    def partitions_from(self, df: DataFrame, date_col: Column) -> list[str]:
        """Return the existing date partitions on or after the earliest `date_col` value in `df`."""
        partitions = self.recover().partitions()
        min_date = partitions and df.agg(F.min(date_col).cast("string")).first()[0]
        return [name for name in partitions if min_date and name >= min_date]

    def file_count(self, partition: str) -> int:
        return len((self.root / f"{self.partition}={partition}").names())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only `partitions`. Files in pruned partitions are never listed."""
        scans = []
        for directory, names in self._contents():
            selected = _filter_partitions(names, partitions)
            if selected and selected == directory.names():
                scans.append(self._reader().load(str(directory)))
            elif selected:
                reader = self._reader().option("basePath", str(directory))
                scans.append(reader.load([str(directory / name) for name in selected]))
        if not scans:
            return create_small_df(self.spark, [], self.columns)
        return reduce(DataFrame.unionByName, scans).select(*self.columns.names)

    def unseen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Deduplicate `df` and drop keys already in the table. Rows sharing a key must be identical.

        The lookup is limited to the partitions and key range of `df`.
        """
        if self.recover().is_empty():
            return df.distinct()
        key_ranges = (
            df.groupBy(self._partition_name())
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        if not key_ranges:
            return df
        partitions, min_keys, max_keys = zip(*key_ranges)
        existing_df = self._keys(partitions, key_col).filter(
            F.col(key_col).between(min(min_keys), max(max_keys))
        )
        return df.dropDuplicates([key_col]).join(existing_df, key_col, "left_anti")

    def has_receipt(self, write_id: str) -> bool:
        """Return whether `write_id` has a commit marker, meaning that the write completed."""
        return (self.recover().root / _HISTORY / _commit_marker_name(write_id)).exists()

    def replaced_files(self) -> DataFrame:
        """Return the `path`, `bytes` and `replaced_at` of files replaced by completed writes.

        Reads and retries do not need these files: the commit marker is their enclosing directory.
        """
        history_dir = self.root / _HISTORY
        if not history_dir.exists():
            return create_small_df(
                self.spark, [], "path string, bytes long, replaced_at timestamp"
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        relative_path = F.substring_index("path", f"/{_HISTORY}/", -1)
        commit_marker, entry = (
            F.split_part(relative_path, F.lit("/"), F.lit(index)) for index in (1, 2)
        )
        files_df = reader.load(str(history_dir)).withColumns(
            {"receipt": commit_marker, "entry": entry}
        )
        manifests_df = files_df.filter(F.col("entry") == _REPLACE_MANIFEST_FILE).select(
            "receipt", "modificationTime"
        )
        replaced_df = files_df.filter("entry = 'old'").select(
            "receipt", "path", "length"
        )
        return (
            replaced_df.join(manifests_df, "receipt")
            .drop("receipt")
            .toDF("path", "bytes", "replaced_at")
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append `df` to the table. Repeating a `write_id` is a no-op."""
        if staging_dir := self._stage(df, _APPENDING, write_id):
            self._commit(staging_dir, replaces=[])

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        write_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite `partitions`, or the whole table, with `df`.

        `df` may be derived from this table. `check` validates the staged rows and can raise to
        abort the write. After an interruption, `read` returns either all old rows or all new rows.
        Set `gathered` to skip the shuffle when `df` is already clustered by the partition column.
        """
        if staging_dir := self._stage(df, _REPLACING, write_id, gathered):
            if check:
                check(self._reader().load(str(staging_dir / "new")))
            self._commit(
                staging_dir, replaces=_filter_partitions(self.root.names(), partitions)
            )

    def replace_written(self, df: DataFrame, quarantine: "Table | None" = None) -> None:
        """Dynamically overwrite the partitions present in `df`, evaluating it only once.

        If `quarantine` is given, rows with a null partition value overwrite that table instead.
        """
        staging_dir = self._stage(df, _REPLACING, None)
        if quarantine:
            null_dir = staging_dir / "new" / f"{self.partition}={_NULL_PARTITION}"
            quarantine_dir = staging_dir / "set_aside"
            if null_dir.exists():
                null_dir.move_to(quarantine_dir)
            quarantine.replace(
                Table(self.spark, str(quarantine_dir), quarantine.columns).read()
            )
        staged_names = set((staging_dir / "new").names())
        self._commit(
            staging_dir,
            replaces=[name for name in self.root.names() if name in staged_names],
        )

    def recover(self) -> "Table":
        """Complete interrupted commits. Call this before reading data that a write depends on."""
        for staging_dir in self._sealed(_REPLACING):
            self._complete(staging_dir, _pending_replacements(staging_dir))
        for staging_dir in self._sealed(_APPENDING):
            self._complete(staging_dir, [])
        return self

    def _keys(self, partitions: Collection[str], key_col: str) -> DataFrame:
        return self.read(partitions).select(key_col)

    def _partition_name(self) -> Column:
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(_NULL_PARTITION))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(self.columns)

    def _stage(
        self, df: DataFrame, mode: str, write_id: str | None, gathered: bool = False
    ) -> Location | None:
        """Write `df` to a new staging directory, unless `write_id` is already committed."""
        if self.partition and not all(map(_partition_value, self.root.names())):
            raise ValueError(
                f"{self.root} holds files that are not stored by {self.partition}; "
                "copy them into a new table first"
            )
        write_id = write_id or uuid.uuid4().hex
        if self.has_receipt(write_id):
            return None
        staging_dir = (
            self.root / mode / f"{_commit_marker_name(write_id)}.{uuid.uuid4().hex}"
        )
        partition_cols = [self.partition] if self.partition else []
        df = df.to(
            StructType([field for field in self.columns if field.name in df.columns])
        )
        if partition_cols and not gathered:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.hint("rebalance", *partition_cols)
        writer = df.write.format(self.file_format).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.partitionBy(*partition_cols).save(str(staging_dir / "new"))
        return staging_dir

    def _commit(self, staging_dir: Location, replaces: list[str]) -> None:
        (staging_dir / _REPLACE_MANIFEST_FILE).write_text(json.dumps(replaces))
        self._complete(staging_dir, replaces)

    def _complete(self, staging_dir: Location, replaces: list[str]) -> None:
        if replaces:
            _move_entries(replaces, self.root, (staging_dir / "old").make())
        _move_entries((staging_dir / "new").names(), staging_dir / "new", self.root)
        if feed_files := (staging_dir / "feed").names():
            _move_entries(
                feed_files, staging_dir / "feed", (self.root / FEED_DIR).make()
            )
        staging_dir.move_to(
            (self.root / _HISTORY).make() / staging_dir.name.rpartition(".")[0]
        )

    def _sealed(self, mode: str) -> list[Location]:
        if self.root.is_file():
            return []
        staging_dirs = (self.root / mode / name for name in (self.root / mode).names())
        return [
            staging_dir
            for staging_dir in staging_dirs
            if (staging_dir / _REPLACE_MANIFEST_FILE).exists()
        ]

    def _contents(self) -> list[tuple[Location, list[str]]]:
        """List the data directories and their entries, treating committed overwrites as complete."""
        committed_dirs = self._sealed(_REPLACING)
        replaced = {
            name
            for staging_dir in committed_dirs
            for name in _pending_replacements(staging_dir)
        }
        contents = [
            (self.root, [name for name in self.root.names() if name not in replaced])
        ]
        contents += [
            (staging_dir / "new", (staging_dir / "new").names())
            for staging_dir in committed_dirs
        ]
        return [(directory, names) for directory, names in contents if names]


def _commit_marker_name(write_id: str) -> str:
    return f"write-{quote(write_id, safe='')}"


def _partition_value(entry: str) -> str:
    return entry.partition("=")[2]


def _filter_partitions(
    entries: list[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        entry
        for entry in entries
        if partitions is None or _partition_value(entry) in partitions
    ]


def _pending_replacements(staging_dir: Location) -> list[str]:
    return sorted(
        set(json.loads((staging_dir / _REPLACE_MANIFEST_FILE).read_text()))
        - set((staging_dir / "old").names())
    )


def _move_entries(
    names: Sequence[str], source_dir: Location, target_dir: Location
) -> None:
    """Move files and partition directories, merging partitions that already exist in the target."""

    def move_entry(name: str) -> None:
        source = source_dir / name
        target = target_dir / name
        if not target.exists():
            source.move_to(target)
            # If a concurrent writer just created the same partition, the rename nested ours in it.
            source = target / name
        if _partition_value(name):
            _move_entries(source.names(), source, target)

    if len(names) <= _MAX_PARALLEL_MOVES:
        for name in names:
            move_entry(name)
    else:
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(move_entry, names))
