"""Read and write sensor CSV exports, resolving columns from each file's own header.

Spark's CSV reader assumes the same column order in all files, so the files are read as text. A
small file is read as a single row that includes its header. A large or compressed file is read
line by line, in parallel if it is splittable, and its lines are joined to its header.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spindlewatch.operators.cleaning import normalize_readings, with_column_once
from spindlewatch.schemas import (
    BIGINT,
    CSV_HEADERS,
    EXPORTED_READING_SCHEMA,
    STRING,
    schema,
)
from spindlewatch.session import materialize
from spindlewatch.sources.locations import Location

# Lines are keyed by file name and line number, independent of input splits and modification time.
LINE_KEY = ("name_id", "line_no")
QUARANTINE_SCHEMA = schema(file_id=BIGINT, reason=STRING, line=STRING)
WHOLE_FILE_BYTES = 4 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_EXPORT_FILENAME_PATTERN = r"/export_(-?\d+)_at_(-?\d+)\.csv\z"


def read_readings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read the valid readings in a directory: nine typed columns, `landed_at` and the line key."""
    return filter_accepted(parse_export_text(read_export_text(spark, exports_dir)))


def list_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """List the `export_id`, `file_id` and `modified_at` of each export without opening any files.

    A file redelivered under the same name is a new export. Empty files have a null `modified_at`.
    """
    files = _read_whole_files(_reader(spark, exports_dir), exports_dir).select(
        *_file_metadata_columns()
    )
    # Scans skip empty files, so get them from Spark's file listing, keeping the list in the JVM.
    jvm = spark._jvm
    paths = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing_df = DataFrame(paths_ds.toDF(), spark).select(
        _normalize_path(F.col("value"))
    )
    return _with_export_ids(listing_df.join(files, "path", "left")).select(
        "export_id", "file_id", "modified_at"
    )


def read_export_text(
    spark: SparkSession, exports_dir: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read exports as text: one row per small file, or per line of a large or compressed file.

    The result is a streaming DataFrame if `stream_reader` is given.
    """
    reader = _reader(spark, exports_dir, stream_reader)
    is_compressed = F.col("_metadata.file_name").rlike(r"\.(gz|bz2)\z")
    is_small = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~is_compressed
    metadata_cols = *_file_metadata_columns(), F.col(
        "_metadata.file_block_start"
    ).alias("block_start")
    lines = reader.text(exports_dir, lineSep="\n").filter(~is_small)
    files = _read_whole_files(reader, exports_dir).filter(is_small)
    return files.select(
        *metadata_cols, F.col("content").cast(STRING), F.lit(True).alias("whole")
    ).union(lines.select(*metadata_cols, "value", F.lit(False)))


def parse_export_text(
    text_df: DataFrame, keep: Sequence[str] = (), only: DataFrame | None = None
) -> DataFrame:
    """Parse a batch from `read_export_text`, optionally limited to `list_exports` rows in `only`.

    Each data line produces one row, whose `reason` is null for a valid reading and otherwise holds
    the rejection reason. An invalid header also produces a rejected row.
    """

    def filter_exports(files: DataFrame) -> DataFrame:
        files = _with_export_ids(files)
        return files if only is None else files.join(only, "export_id", "left_semi")

    lines = _split_files_into_lines(filter_exports(text_df.filter("whole")))
    if not (raw_lines := text_df.filter("not whole")).isEmpty():
        lines = lines.unionByName(
            _number_lines_across_blocks(raw_lines, filter_exports),
            allowMissingColumns=True,
        )
    should_parse = F.when(F.col("line_no") == 0, ~F.col("usable")).otherwise(
        F.col("line") != ""
    )
    return _parse_lines(
        lines.filter(should_parse), "file_id", *LINE_KEY, "landed_at", "line", *keep
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse exports stored in a table into `file_id`, `reason` and nine columns per data line."""
    is_large = F.octet_length("content") > WHOLE_FILE_BYTES
    large_file_lines = _split_files_into_lines(files.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    lines = _split_files_into_lines(files.filter(~is_large)).unionByName(
        large_file_lines
    )
    return _parse_lines(
        lines.filter((F.col("line_no") > 0) & (F.col("line") != "")), "file_id"
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid readings."""
    return parsed_df.filter(F.isnull("reason")).drop("reason", "line")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    return parsed_df.filter(F.isnotnull("reason")).select(*QUARANTINE_SCHEMA.names)


def reject_empty_exports(listing_df: DataFrame) -> DataFrame:
    """Build quarantine rows for the empty files in a `list_exports` result."""
    empty_files = listing_df.filter(F.isnull("modified_at"))
    return empty_files.select("file_id", F.lit("empty_file"), F.lit("")).toDF(
        *QUARANTINE_SCHEMA.names
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, the first line of `content`, and an `is_empty` flag."""
    first_line = F.regexp_replace(
        F.substring_index("content", "\n", 1), f"^{_BYTE_ORDER_MARK}", ""
    )
    is_empty = F.col("content").isin("", _BYTE_ORDER_MARK)
    return files.withColumns(
        {"header": _strip_carriage_return(first_line), "is_empty": is_empty}
    )


def with_layout(files: DataFrame) -> DataFrame:
    """Parse and validate `header`, adding `width`, `places`, `missing_headers` and `usable`."""
    names = F.transform(_split_fields(F.col("header")), _unquote_field)
    files = files.withColumn("names", F.coalesce(names, F.array()))
    names, required = F.col("names"), F.lit(list(CSV_HEADERS.values()))
    missing_count = F.size(F.array_except(required, names))
    matched_count = F.size(
        F.filter(names, lambda name: F.array_contains(required, name))
    )
    return files.withColumns(
        {
            "width": F.size(names),
            "places": F.transform(
                required, lambda n: (F.array_position(names, n) - 1).cast("int")
            ),
            "missing_headers": missing_count,
            "usable": (missing_count == 0) & (matched_count == len(CSV_HEADERS)),
        }
    ).drop("names")


def land_exports(files: DataFrame, exports_dir: str) -> None:
    """Write exports stored in a table to a directory, byte for byte, from the executors.

    File names encode `file_id` and `landed_at`, which this module's readers parse back out. For
    other file names, `landed_at` is the modification time and `file_id` is a hash of the path,
    modification time and size.
    """
    uri = Location(files.sparkSession, exports_dir).make().uri()
    arrow_uri = re.sub(r"^s3[an]:", "s3:", uri).removeprefix("file:")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    name = F.format_string("export_%s_at_%s.csv", "file_id", F.unix_micros("landed_at"))
    written_df = files.select(name.alias("name"), "content").mapInArrow(
        write_partition, "name string"
    )
    written_df.write.format("noop").mode("append").save()


def _reader(
    spark: SparkSession, exports_dir: str, stream_reader: DataStreamReader | None = None
):
    Location(spark, exports_dir).require("sensor exports")
    return (stream_reader or spark.read).option("recursiveFileLookup", True)


def _read_whole_files(reader, exports_dir: str) -> DataFrame:
    return reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(exports_dir)


def _file_metadata_columns() -> list[Column]:
    return [
        _normalize_path(F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
    ]


def _normalize_path(path: Column) -> Column:
    # A URI without a host can appear as either file:///a or file:/a, depending on the source.
    return F.regexp_replace(path, r"^(\w+):///", "$1:/").alias("path")


def _with_export_ids(files: DataFrame) -> DataFrame:
    filename_id, landed_micros = (
        _extract_filename_number(F.col("path"), group) for group in (1, 2)
    )
    export_id = F.xxhash64("path", "modified_at", "size")
    return files.withColumns(
        {
            "export_id": export_id,
            "file_id": F.coalesce(filename_id, export_id),
            "name_id": F.coalesce(filename_id, F.xxhash64("path")),
            "landed_at": F.coalesce(F.timestamp_micros(landed_micros), "modified_at"),
        }
    )


def _split_files_into_lines(files: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(F.split("content", "\n")).alias("line_no", "line")
    lines = with_layout(with_header(files)).select("*", exploded_lines).drop("content")
    return lines.withColumns(
        {
            "line": _strip_carriage_return(F.col("line")),
            "line_no": F.col("line_no").cast(BIGINT),
        }
    )


def _number_lines_across_blocks(
    raw_lines: DataFrame, filter_exports: Callable
) -> DataFrame:
    """Assign per-file line numbers: position in the block plus the line count of earlier blocks."""
    lines = raw_lines.withColumns(
        {
            "line": _strip_carriage_return(F.col("content")),
            "serial": F.monotonically_increasing_id(),
        }
    )
    blocks = lines.groupBy("path", "modified_at", "size", "block_start").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    file_window = Window.partitionBy("path").orderBy("block_start")
    line_offset = (
        F.sum("lines").over(file_window) - F.col("lines") - F.col("first_serial")
    )
    first_block_lines = lines.filter(F.col("block_start") == 0)
    headers = first_block_lines.groupBy("path").agg(
        F.min_by("line", "serial").alias("header")
    )
    block_metadata = filter_exports(blocks.withColumn("shift", line_offset)).join(
        with_layout(headers), "path"
    )
    return (
        lines.drop("modified_at", "size", "content")
        .join(materialize(block_metadata), ["path", "block_start"])
        .withColumn("line_no", F.col("serial") + F.col("shift"))
    )


def _parse_lines(lines: DataFrame, *keep: str) -> DataFrame:
    fields_df = with_column_once(lines, "fields", _split_fields(F.col("line")))
    raw_cols = {
        header: _unquote_field(F.get("fields", F.col("places")[index]))
        for index, header in enumerate(CSV_HEADERS.values())
    }
    typed_df = normalize_readings(
        fields_df.withColumns(raw_cols), [*keep, "usable", "fields", "width"]
    )
    reason = (
        F.when(~F.col("usable"), "bad_header")
        .when(F.isnull("fields"), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(F.isnull("reading.udi"), "no_udi")
    )
    parsed_df = with_column_once(
        typed_df, "reading", F.struct(*EXPORTED_READING_SCHEMA.names)
    )
    return parsed_df.select(*keep, reason.alias("reason"), "reading.*")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    plain_fields = F.split(line, ",")
    return F.when(~line.contains('"'), plain_fields).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _extract_filename_number(path: Column, group: int) -> Column:
    return F.regexp_extract(path, _EXPORT_FILENAME_PATTERN, group).try_cast(BIGINT)
