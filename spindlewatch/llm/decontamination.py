"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each benchmark item is split into sliding windows, represented as sets of (word shingle, offset)
pairs. A matching document misses at most k of a window's shingles, for a known k, so it must
contain at least one of any k + 1. Joining on the k + 1 rarest in the corpus, the window's *prefix*,
yields few candidates. These are pruned by length and position, then verified word by word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import build_list_array, batch_slices
from spindlewatch.llm.frames import (
    SPANS_SCHEMA,
    merge_spans,
    sanitize_utf8,
    materialize,
)
from spindlewatch.llm.words import BATCH_BYTES, Words

# Cap each Bloom filter at 32 MiB. A very large benchmark only adds false positives to the join.
_MAX_BLOOM_HASH_BITS = 28


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    changed_words: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matching word `spans` and their benchmark `item_ids`.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item,
    or the whole item if it is shorter. A match allows up to `changed_words` word substitutions, or
    fewer if the window is too short to leave one shingle intact. Words are runs of digits, letters
    and non-ASCII characters, with ASCII letters lowercased.

    Texts are never truncated. Null and empty texts have no words and produce no matches, nor does
    an empty benchmark. Every input row yields one output row, regardless of its ID. Duplicate items
    are listed once, and items with a null ID match but are not listed. Extra columns are ignored.
    """
    if not 1 <= shingle_words <= window_words or changed_words < 0:
        raise ValueError(
            "Need 1 <= shingle_words <= window_words and changed_words >= 0"
        )
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    item_windows = materialize(
        _extract_item_windows(benchmark, window_words, shingle_words)
    ).rows
    shingles = _explode_window_shingles(item_windows, changed_words)
    sizes = [row.size for row in item_windows.select("size").distinct().collect()]
    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            _count_corpus_shingles(texts, _build_bloom_filter(shingles), sizes),
        )
    ).rows
    doc_probes = materialize(
        _build_probes(
            texts, _build_bloom_filter(prefixes), sizes, window_words, shingle_words
        )
    ).rows
    matches = materialize(_find_window_matches(doc_probes, prefixes)).rows

    matched_items = (
        matches.select("row", "phrase")
        .distinct()
        .join(item_windows.select("phrase", "item_id"), "phrase")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        doc_probes.join(merge_spans(matches, ["row"]), "row", "left")
        .join(matched_items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    join_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("version"))
    contamination = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, window_words
    )
    contaminated_keys = materialize(
        contamination.filter(F.size("spans") > 0).select(F.col("doc_id").alias("key"))
    ).rows
    return docs.join(
        contaminated_keys, join_key == contaminated_keys["key"], "left_anti"
    )


def _extract_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Extract each item's distinct windows: `phrase`, `shingles` and shingle `size` in words."""

    @F.arrow_udf("words array<string>, shingles array<long>")
    def tokenize_and_shingle(texts: pa.Array) -> pa.Array:
        word_lists, hashes = [], []
        for row in range(len(texts)):
            words = Words(texts[row : row + 1])
            shingle_size = max(1, min(shingle_words, words.counts[0]))
            word_lists.append(words.data.split())
            hashes.append(words.shingles(shingle_size)[1].view(np.int64))
        columns = [
            pa.array(word_lists, pa.list_(pa.string())),
            pa.array(hashes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    window_size = F.least(F.size("words"), F.lit(window_words))
    shingle_size = F.least(window_size, F.lit(shingle_words))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - window_size + 1),
        lambda start: F.struct(
            F.array_join(F.slice("words", start, window_size), " ").alias("phrase"),
            F.slice("shingles", start, window_size - shingle_size + 1).alias(
                "shingles"
            ),
            shingle_size.alias("size"),
        ),
    )
    items = benchmark.select(
        "item_id", tokenize_and_shingle(sanitize_utf8("text")).alias("item")
    )
    item_windows = items.select("item_id", "item.*").select(
        "item_id", F.inline_outer(windows)
    )
    return item_windows.filter("size > 0").distinct()


def _explode_window_shingles(item_windows: DataFrame, changed_words: int) -> DataFrame:
    """Explode each distinct window into one row per shingle, with its word substitution limit."""
    max_changes = F.least(F.lit(changed_words), F.expr("(size(shingles) - 1) DIV size"))
    return item_windows.dropDuplicates(["phrase"]).select(
        "phrase",
        "size",
        (F.size("shingles") + F.col("size") - 1).alias("length"),
        max_changes.alias("changes"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a size-capped, single-hash Bloom filter of the given shingles."""
    hash_bits = min(shingles.count().bit_length() + 10, _MAX_BLOOM_HASH_BITS)
    bit_positions = shingles.select(
        F.col("shingle").bitwiseAND((1 << hash_bits) - 1).alias("slot")
    )
    block_index = F.shiftright("slot", 6)
    mask = F.expr("shiftleft(1L, int(slot & 63))")
    block_indices, masks = (
        bit_positions.groupBy(block_index).agg(F.bit_or(mask)).toArrow().columns
    )
    bitset = np.zeros(1 << hash_bits - 6, np.int64)
    bitset[block_indices.to_numpy()] = masks.to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitset)


def _filter_shingles(words: Words, sieve: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Return the start, hash and size of shingles passing the Bloom filter, sorted by start."""
    candidates = [np.empty((3, 0), np.int64)]
    for size in sizes:
        starts, hashes = words.shingles(size)
        hashes = hashes.view(np.int64)
        hits = np.flatnonzero(sieve[hashes >> 6 & len(sieve) - 1] >> (hashes & 63) & 1)
        candidates.append([starts[hits], hashes[hits], np.full(len(hits), size)])
    candidates = np.hstack(candidates)
    return candidates.take(np.argsort(candidates[0]), axis=1)


def _count_corpus_shingles(
    texts: DataFrame, sieve: Broadcast, sizes: list[int]
) -> DataFrame:
    """Count occurrences of the benchmark's shingles across all documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(batch["text"], BATCH_BYTES):
                candidates = _filter_shingles(
                    Words(batch["text"][batch_slice]), sieve.value, sizes
                )
                yield pa.record_batch(
                    list(np.unique_counts(candidates[1])), ["shingle", "uses"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(shingles: DataFrame, corpus_counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than its allowed substitutions can affect."""
    by_frequency = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("uses"), "shingle", "offset"
    )
    return (
        shingles.join(corpus_counts, "shingle", "left")
        .withColumn("place", F.row_number().over(by_frequency))
        .filter("place <= changes * size + 1")
        .select("shingle", "phrase", "length", "offset", "changes")
    )


def _extract_probe_batch(
    sieve: Broadcast,
    sizes: list[int],
    window_words: int,
    shingle_words: int,
    texts: pa.Array,
) -> pa.Array:
    words = Words(texts)
    starts, shingles, size = _filter_shingles(words, sieve.value, sizes)
    doc_indices = words.owners[starts]
    # A short shingle is a whole window and needs no context. Others can be at any window offset.
    context_radius = np.where(size < shingle_words, 0, window_words - size)
    context_starts = np.maximum(starts - context_radius, words.firsts[doc_indices])
    context_ends = np.minimum(
        starts + size + context_radius, words.firsts[doc_indices + 1]
    )
    probes = build_list_array(
        doc_indices,
        len(texts),
        shingle=shingles,
        position=starts - words.firsts[doc_indices],
        lead=starts - context_starts,
        context=words.phrases(context_starts, context_ends),
    )
    return pa.StructArray.from_arrays([words.counts, probes], ["n_words", "probes"])


def _build_probes(
    texts: DataFrame,
    sieve: Broadcast,
    sizes: list[int],
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Replace each document's text with its candidate prefix shingles and their context words."""
    extract_batch = partial(
        _extract_probe_batch, sieve, sizes, window_words, shingle_words
    )
    probe_schema = "struct<shingle: long, position: long, lead: long, context: string>"

    @F.arrow_udf(f"n_words long, probes array<{probe_schema}>")
    def extract_probes(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_batch(batch[s]) for s in batch_slices(batch, BATCH_BYTES)]
        )

    doc_probes = texts.select("doc_id", extract_probes("text").alias("found"))
    return doc_probes.select(
        "doc_id", "found.*", F.monotonically_increasing_id().alias("row")
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document `row`, `phrase`, `start` and `end` of every window match."""
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    length_filter = F.col("n_words") >= F.col("length")
    position_filter = (start >= 0) & (end <= F.col("n_words"))
    slice_start = (F.col("lead") - F.col("offset") + 1).cast("int")
    candidate_words = F.slice(F.split("context", " +"), slice_start, F.col("length"))
    mismatches = F.array_remove(
        F.zip_with(candidate_words, F.split("phrase", " "), lambda a, b: a != b), False
    )
    return (
        doc_probes.select("row", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .filter(
            F.when(
                length_filter & position_filter, F.size(mismatches) <= F.col("changes")
            )
        )
        .select("row", "phrase", start.alias("start"), end.alias("end"))
    )
