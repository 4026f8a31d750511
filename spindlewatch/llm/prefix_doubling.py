"""Find repeats by suffix sorting with distributed prefix doubling (Manber and Myers, 1993).

A position's *rank* orders its suffix among all others by the first `width` bytes. Sorting and
re-ranking the pairs (rank at p, rank at p + offset) extends the ordering to `width + offset` bytes.
Pairs are range-partitioned, so ranks preserve suffix array order. A position with a unique rank
cannot start a repeat and is pruned. Iteration stops when no pairs remain, or when a pair covers
the target length.

A shard holds about `task_size` positions and never splits a passage. `ranks` holds its sorted
distinct ranks, and `slots` holds each position's 1-based index into `ranks`, or 0 if pruned. Before
the first pass a shard stores its text instead, from which the initial ranks are derived.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    dense_ranks,
    sliding_uint64,
    last_positions,
    build_list_array,
    lengths_to_offsets,
)
from spindlewatch.llm.frames import MaterializedTable
from spindlewatch.llm.shards import exchange, pack, materialize_shards, unpack

# A seven-byte prefix, read as a big-endian integer, can be used directly as a rank.
_INITIAL_WIDTH = 7
# Range bounds come from a sample capped at 64 MiB. Larger inputs get larger ranges.
_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 1 << 17
_RANK_BITS = 40
_DIGEST_BYTES = 16

_SHARD_SCHEMA = (
    "passages binary, digests array<binary>, pairs long, "
    "sample array<struct<head: long, tail: long>>"
)
_INITIAL_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, text binary, width long"
_RANKED_SHARD_SCHEMA = f"shard long, {_SHARD_SCHEMA}, ranks binary, slots binary"


def digest(passage: Column | str) -> Column:
    """Return the 128-bit hash that identifies a passage in `find_repeated_windows`."""
    return F.substring(F.unhex(F.sha2(passage, 256)), 1, _DIGEST_BYTES)


def find_repeated_windows(
    passages: DataFrame, length: int, task_size: int
) -> MaterializedTable:
    """Find the `length`-byte windows of each passage that also occur under a smaller `doc_id`.

    Returns one row per input (`doc_id`, `passage`), with its `doc_id`, `digest` and `spans`.
    """
    width = min(_INITIAL_WIDTH, (length + 1) // 2)
    offset = min(width, length - width)
    stride = max(1, task_size // _SAMPLES_PER_RANGE)
    build_shards = partial(_build_initial_shards, width, offset, stride, task_size)
    shards = materialize_shards(
        passages.mapInArrow(build_shards, _INITIAL_SHARD_SCHEMA)
    )
    while True:
        num_pairs, limits = _compute_range_bounds(shards.rows)
        if width + offset == length or not num_pairs:
            break
        width += offset
        next_offset = min(width, length - width)
        build_requests = partial(_request_ranks, offset, limits)
        rerank = partial(_rerank, offset, next_offset, stride)
        ranked = exchange(
            shards.rows,
            len(limits) + 1,
            build_requests,
            _rank_pairs,
            rerank,
            _RANKED_SHARD_SCHEMA,
        )
        shards.remove()
        shards, offset = ranked, next_offset

    build_requests = partial(_request_owners, offset, limits)
    schema = "doc_id long, digest binary, spans array<struct<start: long, end: long>>"
    build_spans = partial(_build_repeat_spans, offset, length)
    windows = exchange(
        shards.rows,
        len(limits) + 1,
        build_requests,
        _has_smaller_owner,
        build_spans,
        schema,
    )
    shards.remove()
    return windows


def _compute_range_bounds(shards: DataFrame) -> tuple[int, np.ndarray]:
    """Return the remaining pair count and sampled bounds for balanced range partitions."""
    num_pairs, num_samples = shards.agg(F.sum("pairs"), F.sum(F.size("sample"))).first()
    fraction = min(1.0, _MAX_RANGES * _SAMPLES_PER_RANGE / (num_samples or 1))
    sample_table = shards.select(F.inline("sample")).sample(fraction, seed=0).toArrow()
    sample = np.rec.fromarrays([column.to_numpy() for column in sample_table.columns])
    return num_pairs or 0, np.sort(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _paired_positions(slots: np.ndarray, offset: int) -> np.ndarray:
    """Return the positions p where both p and p + `offset` are still active."""
    return np.flatnonzero((slots[:-offset] > 0) & (slots[offset:] > 0))


def _sample_pairs(
    ranks: np.ndarray, positions: np.ndarray, offset: int, stride: int
) -> dict:
    """Count and sample a shard's rank pairs at `offset`, given one rank per position."""
    sampled = positions[::stride]
    sample = build_list_array(
        np.zeros(len(sampled)), 1, head=ranks[sampled], tail=ranks[sampled + offset]
    )
    return {"pairs": [len(positions)], "sample": sample}


def _initial_ranks(
    text: bytes, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each `width`-byte prefix as an integer, and a mask of those within one passage."""
    prefixes = sliding_uint64(text).copy().byteswap() >> np.uint64(64 - 8 * width)
    in_passage = np.ones(len(text), bool)
    in_passage[last_positions(np.cumsum(sizes), width)] = False
    return prefixes.view(np.int64), in_passage


def _build_initial_shards(
    width: int, offset: int, stride: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, passages in _batch_passages(batches, size):
        # An unranked separator byte prevents pairs from crossing passage boundaries.
        text = b"\0".join([*passages, b""])
        sizes = np.array([len(passage) + 1 for passage in passages])
        ranks, in_passage = _initial_ranks(text, sizes, width)
        yield pa.record_batch(
            {
                "passages": [pack(doc_ids, sizes)],
                "digests": [
                    [
                        hashlib.sha256(passage).digest()[:_DIGEST_BYTES]
                        for passage in passages
                    ]
                ],
                **_sample_pairs(
                    ranks, _paired_positions(in_passage, offset), offset, stride
                ),
                "text": [zstandard.compress(text)],
                "width": [width],
            }
        )


def _batch_passages(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[list, list]]:
    doc_ids, passages, num_bytes = [], [], 0
    for batch in batches:
        for doc_id, passage in zip(
            batch["doc_id"].to_pylist(), batch["passage"].to_pylist()
        ):
            doc_ids.append(doc_id)
            passages.append(passage)
            num_bytes += len(passage)
            if num_bytes >= size:
                yield doc_ids, passages
                doc_ids, passages, num_bytes = [], [], 0
    if passages:
        yield doc_ids, passages


class _RankPairs:
    """A shard's sorted distinct rank pairs, with the pair index for each active position."""

    def __init__(self, shard: dict, offset: int):
        self.doc_ids, self.sizes = unpack(shard["passages"])
        if "text" in shard:
            text = zstandard.decompress(shard["text"])
            prefixes, in_passage = _initial_ranks(text, self.sizes, shard["width"])
            ranks, rank_indices = dense_ranks(prefixes)
            slots = (rank_indices + 1) * in_passage
        else:
            [ranks], [slots] = unpack(shard["ranks"]), unpack(shard["slots"])
        self.positions = _paired_positions(slots, offset)
        bits = len(ranks).bit_length()
        packed_pairs = slots[self.positions] << bits | slots[self.positions + offset]
        distinct, self.pair_of = dense_ranks(packed_pairs)
        self.columns = [
            ranks[(distinct >> bits) - 1],
            ranks[(distinct & (1 << bits) - 1) - 1],
        ]

    def ranges(self, limits: np.ndarray) -> np.ndarray:
        """Return each pair's range partition index: the number of bounds at or below it."""
        split_points = np.searchsorted(np.rec.fromarrays(self.columns), limits)
        sizes = np.diff(split_points, prepend=0, append=len(self.columns[0]))
        return np.repeat(np.arange(len(sizes)), sizes)

    def owners(self) -> np.ndarray:
        """Return the `doc_id` of each active position."""
        return np.repeat(self.doc_ids, self.sizes)[self.positions]


def _dense_rank_pairs(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Return the dense rank of each (head, tail) pair in lexicographic order."""
    distinct_tails, tail_ranks = dense_ranks(tails)
    return dense_ranks(dense_ranks(heads)[1] * len(distinct_tails) + tail_ranks)[1]


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_mins = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, groups, values)
    return group_mins


def _request_ranks(offset: int, limits: np.ndarray, shard: dict):
    pairs = _RankPairs(shard, offset)
    return pairs.columns, pairs.ranges(limits)


def _rank_pairs(key_range: int, columns: np.ndarray) -> np.ndarray:
    """Return each pair's new rank shifted left by one; the low bit flags pairs in multiple shards."""
    local_ranks = _dense_rank_pairs(*columns)
    return (key_range << _RANK_BITS | local_ranks) << 1 | (
        np.bincount(local_ranks)[local_ranks] > 1
    )


def _rerank(
    offset: int, next_offset: int, stride: int, shard: dict, answers: np.ndarray
) -> pa.Table:
    pairs = _RankPairs(shard, offset)
    is_repeated = (answers & 1 == 1) | (np.bincount(pairs.pair_of) > 1)
    slots = np.zeros(pairs.sizes.sum(), np.int64)
    slots[pairs.positions] = (np.cumsum(is_repeated) * is_repeated)[pairs.pair_of]
    ranks = answers[is_repeated] >> 1
    position_ranks = np.append(0, ranks)[slots]
    return pa.table(
        {
            **{name: [shard[name]] for name in ("shard", "passages", "digests")},
            **_sample_pairs(
                position_ranks,
                _paired_positions(slots, next_offset),
                next_offset,
                stride,
            ),
            "ranks": [pack(ranks, ascending=True)],
            "slots": [pack(slots)],
        }
    )


def _request_owners(offset: int, limits: np.ndarray, shard: dict):
    pairs = _RankPairs(shard, offset)
    return [*pairs.columns, _min_by_group(pairs.owners(), pairs.pair_of)], pairs.ranges(
        limits
    )


def _has_smaller_owner(_: int, columns: np.ndarray) -> np.ndarray:
    heads, tails, doc_ids = columns
    pair_ranks = _dense_rank_pairs(heads, tails)
    return _min_by_group(doc_ids, pair_ranks)[pair_ranks] < doc_ids


def _build_repeat_spans(
    offset: int, length: int, shard: dict, smaller_elsewhere: np.ndarray
) -> pa.Table:
    pairs = _RankPairs(shard, offset)
    doc_ids = pairs.owners()
    smaller_in_shard = _min_by_group(doc_ids, pairs.pair_of)[pairs.pair_of] < doc_ids
    repeated = pairs.positions[
        smaller_in_shard | (smaller_elsewhere[pairs.pair_of] == 1)
    ]
    is_run_start = np.diff(repeated, prepend=-2) > 1
    starts = repeated[is_run_start]
    ends = repeated[np.roll(is_run_start, -1)] + length
    offsets = lengths_to_offsets(pairs.sizes)
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    passage_starts = offsets[passage_indices]
    spans = build_list_array(
        passage_indices,
        len(pairs.sizes),
        start=starts - passage_starts,
        end=ends - passage_starts,
    )
    return pa.table(
        {"doc_id": pairs.doc_ids, "digest": shard["digests"], "spans": spans}
    )
