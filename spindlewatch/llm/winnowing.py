"""Use winnowing to reduce a corpus to candidate duplicate passages, with no false negatives.

A *window* is a substring of the target length, and its *anchor* is the minimum hash of its k-grams
(Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor
occurs in no other text is unique. Adjacent windows usually share an anchor, so there is roughly one
anchor per sixteen bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import (
    sliding_uint64,
    last_positions,
    lengths_to_offsets,
    mix64,
)
from spindlewatch.llm.frames import MaterializedTable
from spindlewatch.llm.shards import exchange, pack, materialize_shards, unpack

_KEY_BITS = 56
# Content-defined chunking: about one in this many anchors starts a new passage, so edited copies
# still share most of their passages.
_ANCHORS_PER_PASSAGE = 16


def find_shared_passages(
    texts: DataFrame, length: int, block_bytes: int
) -> MaterializedTable:
    """Find passages covering every window of `length` bytes that occurs in more than one text.

    `texts` has columns `doc_id`, `version` and `data`. The result has `doc_id`, `version` and each
    `passage` with its `start` offset and minimum `anchor`, which similar passages tend to share.
    """
    blocks = materialize_shards(
        texts.mapInArrow(
            partial(_blocks, length, block_bytes),
            "size long, segments binary, data binary",
        )
    )
    total_bytes = blocks.rows.agg(F.sum("size")).first()[0] or 0
    num_ranges = (
        8 * total_bytes // (block_bytes * (length - _gram_length(length) + 2)) + 1
    )

    def extract_keys(block: dict):
        keys = np.sort(_anchor_runs(block, length)[2])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return [keys], keys // ((1 << _KEY_BITS) // num_ranges + 1)

    def flag_shared_keys(_: int, columns: np.ndarray) -> np.ndarray:
        _, key_idx, counts = np.unique(
            columns[0], return_inverse=True, return_counts=True
        )
        return counts[key_idx] > 1

    schema = "doc_id long, version long, start long, anchor long, passage binary"
    get_passages = partial(_extract_passages, length)
    passages = exchange(
        blocks.rows, num_ranges, extract_keys, flag_shared_keys, get_passages, schema
    )
    blocks.remove()
    return passages


def _gram_length(length: int) -> int:
    return max(1, length * 2 // 5)


def _blocks(
    length: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate texts into blocks of about `size` bytes.

    Long texts are split into overlapping segments.
    """

    def build_block() -> pa.RecordBatch:
        data = zstandard.compress(b"".join(parts), 1)
        return pa.record_batch(
            {
                "size": [buffered_bytes],
                "segments": [pack(*zip(*segments))],
                "data": [data],
            }
        )

    stride = size // 4 + 1
    parts, segments, buffered_bytes = [], [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            doc_id, version, data = (value.as_py() for value in row)
            for start in range(0, len(data) - length + 1, stride):
                parts.append(data[start : start + stride + length - 1])
                segments.append((doc_id, version, start, len(parts[-1])))
                buffered_bytes += len(parts[-1])
                if buffered_bytes >= size:
                    yield build_block()
                    parts, segments, buffered_bytes = [], [], 0
    if parts:
        yield build_block()


def _compute_anchors(data: bytes, length: int) -> np.ndarray:
    """Compute the anchor of each window in `data`. Anchors are never 0."""
    gram_length = _gram_length(length)
    words = sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - gram_length + 1, np.uint64)
    for offset in range(0, gram_length, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - gram_length))
        hashes = mix64(hashes + (words[offset : offset + len(hashes)] << excess_bits))
    covered = 1
    grams_per_window = length - gram_length + 1
    while step := min(covered, grams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes | np.uint64(1)


def _anchor_runs(block: dict, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and key of each run of windows with the same segment and anchor."""
    data = zstandard.decompress(block["data"])
    anchors = np.zeros(len(data), np.uint64)
    chunk_size = 1 << 15
    for start in range(0, len(data) - length + 1, chunk_size):
        chunk_anchors = _compute_anchors(
            data[start : start + chunk_size + length - 1], length
        )
        anchors[start : start + len(chunk_anchors)] = chunk_anchors
    anchors[last_positions(np.cumsum(unpack(block["segments"])[3]), length - 1)] = 0
    ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    starts = np.concatenate([[0], ends[:-1]])
    in_segment = anchors[starts] != 0
    keys = mix64(anchors[starts[in_segment]]) >> np.uint64(64 - _KEY_BITS)
    return starts[in_segment], ends[in_segment], keys.astype(np.int64)


def _extract_passages(
    length: int, block: dict, in_other_blocks: np.ndarray
) -> pa.Table:
    doc_ids, versions, doc_offsets, sizes = unpack(block["segments"])
    block_offsets = lengths_to_offsets(sizes)
    starts, ends, keys = _anchor_runs(block, length)
    seg_ids = np.searchsorted(block_offsets, starts, "right") - 1

    key_idx = np.unique(keys, return_inverse=True)[1]
    segment_by_key = np.empty_like(in_other_blocks)
    segment_by_key[key_idx] = seg_ids
    shared = in_other_blocks.astype(bool)
    shared[key_idx[seg_ids != segment_by_key[key_idx]]] = True
    starts, ends, keys, seg_ids = (
        arr[shared[key_idx]] for arr in (starts, ends, keys, seg_ids)
    )

    is_start = (starts != np.roll(ends, 1)) | (keys % _ANCHORS_PER_PASSAGE == 0)
    starts, ends, seg_ids = (
        starts[is_start],
        ends[np.roll(is_start, -1)] + length - 1,
        seg_ids[is_start],
    )
    data = zstandard.decompress(block["data"])
    passages = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.table(
        {
            "doc_id": doc_ids[seg_ids],
            "version": versions[seg_ids],
            "start": doc_offsets[seg_ids] + starts - block_offsets[seg_ids],
            "anchor": np.minimum.reduceat(keys, np.flatnonzero(is_start)),
            "passage": pa.array(passages, pa.binary()),
        }
    )
