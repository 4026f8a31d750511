"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

Best fit treats chunks of equal length as interchangeable, as it does sequences with equal free
space. It therefore runs on the length histogram, whose size is bounded by the sequence length, and
Spark assigns each chunk its position. The result matches a single global run over a corpus of any
size, with no loss of packing efficiency at partition boundaries.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import batch_slices
from spindlewatch.llm.frames import sanitize_utf8, materialize
from spindlewatch.llm.tokens import ID_BYTES, PORTION_BYTES, Encoder
from spindlewatch.session import create_small_df

_MIN_SALTS = 64
_CHUNKS_PER_SALT = 100_000


class Placement(NamedTuple):
    """Assigns chunks of one length, from `first_rank`, to consecutive sequences at `offset`."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Ranges of consecutive sequence ids, indexed by free space in a segment tree.

    Leaf r represents r free tokens, and each node counts the ranges in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits `length` tokens, if any, in logarithmic time."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs.setdefault(free_space, []).append(sequence_ids)
            self._count(free_space, 1)

    def take(self, free_space: int) -> range:
        self._count(free_space, -1)
        return self._runs[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_plan(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit decreasing packing plan from a histogram of chunk lengths.

    A sequence that receives a chunk remains the best fit as long as the next chunk fits, so a whole
    range of sequences is filled in one step. The plan has O(capacity * log(capacity)) rows.
    """
    plan = []
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            free_space = open_sequences.tightest(length) or capacity
            per_seq = min(free_space // length, remaining)
            num_sequences = remaining // per_seq
            if free_space == capacity:
                seq_ids = range(next_id, next_id := next_id + num_sequences)
            else:
                seq_ids = open_sequences.take(free_space)
            filled = seq_ids[:num_sequences]
            plan.append(
                Placement(
                    length,
                    rank,
                    per_seq * len(filled),
                    seq_ids[0],
                    per_seq,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space, seq_ids[num_sequences:])
            open_sequences.add(free_space - per_seq * length, filled)
            rank += per_seq * len(filled)
    return plan


def tokenize_and_chunk(
    docs_df: DataFrame, encoder: Encoder, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks only if it exceeds `capacity`.

    Returns `doc_id`, the zero-based chunk index `piece`, its `start` and `length` in tokens, and
    its `ids`. Null or empty text yields a single one-token chunk. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    get_encoder = encoder.broadcast(docs_df.sparkSession)
    eos = eos_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"], PORTION_BYTES):
                encoded = get_encoder().encode(batch["text"][row_slice]).to_pylist()
                rows, indices, chunks = zip(
                    *(
                        (row, index, ids[start : start + chunk_bytes])
                        for row, ids in enumerate(
                            (doc + eos for doc in encoded), row_slice.start
                        )
                        for index, start in enumerate(range(0, len(ids), chunk_bytes))
                    )
                )
                columns = [
                    batch["doc_id"].take(list(rows)),
                    np.int32(indices),
                    pa.array(chunks),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; other lengths raise ValueError.
    Ties on length are broken by a hash of the chunk key, which makes the result independent of
    partitioning and spreads skewed lengths across tasks. Duplicate rows are packed separately. All
    columns are preserved, but an existing `sequence_id` or `offset` is overwritten.
    """
    df = chunks_df.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    df = materialize(df).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    plan_df = create_small_df(
        chunks_df.sparkSession,
        (placement._asdict() for placement in best_fit_plan(histogram, capacity)),
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    num_salts = max(_MIN_SALTS, max(histogram.values(), default=0) // _CHUNKS_PER_SALT)
    return (
        _rank_within_length(df, num_salts)
        .join(F.broadcast(plan_df), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .select(
            "row.*",
            F.expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
            F.expr("offset + place % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _rank_within_length(df: DataFrame, num_salts: int) -> DataFrame:
    """Add a zero-based `rank` within each length, using salted buckets with cumulative offsets."""
    key_cols = ["row.doc_id", "row.piece"]
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*key_cols), F.lit(num_salts)))
    cum_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets_df = salted_df.groupBy("length", "salt").count()
    buckets_df = buckets_df.select(
        "length", "salt", (cum_count - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_cols)
    )
    ranked_df = salted_df.withColumn("in_part", local_rank).join(
        buckets_df, ["length", "salt"]
    )
    return ranked_df.withColumn("rank", F.col("before") + F.col("in_part") - 1)
