"""Suffix-array deduplication: remove passages that already occur in an earlier document."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.frames import (
    SPANS_SCHEMA,
    merge_spans,
    materialize,
    to_utf8_bytes,
)
from spindlewatch.llm.prefix_doubling import digest, find_repeated_windows
from spindlewatch.llm.winnowing import find_shared_passages


def find_repeats(
    docs: DataFrame, length: int = 50, task_size: int = 1 << 20
) -> DataFrame:
    """Add a `repeats` column with the maximal byte spans duplicated from earlier documents.

    A byte is a duplicate if it lies in a substring of `length` UTF-8 bytes that also occurs in a
    document with a smaller `doc_id`. The result is exact. Provably unique suffixes are pruned
    first, identical passages are deduplicated, and the rest are sorted by prefix doubling. A task
    processes about `task_size` positions at a time, regardless of text length or passage frequency.

    Null, empty and short texts have no repeats, and repetition within a text is ignored. Rows with
    the same `doc_id` are not matched against each other, and rows with a null `doc_id` are excluded
    from matching. All rows and columns are preserved, except that an existing `repeats` is replaced.
    """
    if length < 2:
        raise ValueError("A repeat must be at least 2 bytes long")
    docs = docs.drop("repeats")
    text_hash = F.xxhash64(docs["text"])
    texts = docs.filter(docs["doc_id"].isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_hash.alias("version"),
        to_utf8_bytes("text").alias("data"),
    )
    passages = find_shared_passages(texts, length, block_bytes=4 * task_size)
    # Co-locate similar passages in one shard so their common rank pairs are shuffled only once.
    sort_keys = ["anchor", "passage"]
    distinct_df = passages.rows.groupBy(*sort_keys).agg(F.min("doc_id").alias("doc_id"))
    sorted_df = distinct_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    windows = find_repeated_windows(sorted_df, length, task_size)
    spans_df = materialize(_to_document_spans(passages.rows, windows.rows)).rows
    passages.remove()
    windows.remove()

    join_condition = (docs["doc_id"] == spans_df["doc_id"]) & (
        text_hash == spans_df["version"]
    )
    repeats = F.coalesce(spans_df["spans"], F.array().cast(SPANS_SCHEMA))
    return docs.join(spans_df, join_condition, "left").select(
        docs["*"], repeats.alias("repeats")
    )


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeats` from each text, preserving the input columns.

    Partially covered multi-byte characters are removed entirely, and documents left with only
    whitespace are dropped. Texts without repeats are unchanged, including null and empty ones.
    """
    annotated_df = find_repeats(
        docs.select("doc_id", "text", _non_text_struct(docs).alias("others")), length
    )

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            [part.decode(errors="ignore") for part in parts]
            for parts in _split_around_spans(texts, spans)
        )
        return pa.array(map("".join, decoded), pa.string())

    has_no_repeats = F.size("repeats") == 0
    text = F.when(has_no_repeats, F.col("text")).otherwise(
        remove_spans(to_utf8_bytes("text"), "repeats")
    )
    # Filter inside an array so Spark does not evaluate the UDF again for the predicate.
    filtered_text = F.filter(F.array(text), lambda x: has_no_repeats | x.rlike(r"\S"))
    return annotated_df.select("others.*", F.explode(filtered_text).alias("text")).to(
        docs.schema.toNullable()
    )


def bytes_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the UTF-8 bytes of `text` outside `spans`, which must be sorted and disjoint."""

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())

    return remove_spans(to_utf8_bytes(text), spans)


def _non_text_struct(docs: DataFrame) -> Column:
    return F.struct(docs["*"]).dropFields("text")


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments before, between and after the spans of each text."""
    for text, text_spans in zip(texts, spans):
        data = text.as_py()
        starts, ends = (field.to_pylist() for field in text_spans.values.flatten())
        yield [data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])]


def _to_document_spans(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Convert passage-relative spans to merged, document-relative spans.

    Each passage was ranked only under the first document that contains it. In all other documents
    the entire passage is a duplicate.
    """
    full_span = F.struct(F.lit(0).alias("start"), F.length("passage").alias("end"))
    occurrences = passages.select(
        "doc_id",
        "version",
        F.col("start").alias("origin"),
        digest("passage").alias("digest"),
        F.array(full_span).cast(SPANS_SCHEMA).alias("whole"),
    )
    spans = (
        occurrences.join(windows, ["doc_id", "digest"], "left")
        .select("doc_id", "version", "origin", F.inline(F.coalesce("spans", "whole")))
        .withColumns(
            {bound: F.col("origin") + F.col(bound) for bound in ("start", "end")}
        )
    )
    return merge_spans(spans, ["doc_id", "version"])
