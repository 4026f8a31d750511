"""Compare sorted keys across shards by range-partitioning them.

Duplicate detection needs about one key per byte of text, far too many to use a Spark row for each.
Instead, a *shard* is a single row of arrays, and its distinct keys are shuffled as one compressed
packet per key range. Positions stay local to their shard, and each shard sends a key only once,
however frequent it is.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import lengths_to_offsets, mix64
from spindlewatch.llm.frames import MaterializedTable, materialize

_PACKET_SCHEMA = "target long, runs binary, values binary"
_PACKETS_PER_GROUP = 512


def pack(*columns: np.ndarray, ascending: bool = False) -> bytes:
    """Compress equal-length integer columns, delta-encoding the first if `ascending` is set."""
    table = np.array(columns, "<i8")
    if ascending:
        table[0, 1:] = np.diff(table[0])
    byte_planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return bytes([len(columns), ascending]) + zstandard.compress(
        byte_planes.tobytes(), 1
    )


def unpack(packet: bytes) -> np.ndarray:
    """Decompress the output of `pack` into a matrix with one row per original column."""
    num_columns, ascending = packet[:2]
    data = np.frombuffer(zstandard.decompress(packet[2:]), np.uint8)
    byte_planes = data.reshape(num_columns, 8, len(data) // (8 * num_columns))
    table = np.empty((num_columns, byte_planes.shape[2]), "<i8")
    for byte in range(8):
        table.view(np.uint8)[:, byte::8] = byte_planes[:, byte]
    if ascending:
        np.cumsum(table[0], out=table[0])
    return table


def materialize_shards(df: DataFrame) -> MaterializedTable:
    """Assign each row a shard ID and materialize the result so IDs are stable across retries."""
    return materialize(df.withColumn("shard", F.monotonically_increasing_id()))


def exchange(
    shards: DataFrame,
    num_ranges: int,
    extract_keys: Callable[[dict], tuple[Sequence[np.ndarray], np.ndarray]],
    process_range: Callable[[int, np.ndarray], np.ndarray],
    finalize_shard: Callable[[dict, np.ndarray], pa.Table],
    schema: str,
) -> MaterializedTable:
    """Shuffle every shard's keys into `num_ranges` ranges and send one result per key back.

    `extract_keys(shard)` returns sorted key columns and the range ID of each key.
    `process_range(range_id, columns)` takes one range's keys from all shards and returns an
    integer per key.
    `finalize_shard(shard, results)` takes those results in `extract_keys` order and returns rows
    matching `schema`.
    """
    # With many ranges, one packet per shard and range would be tiny. In that case, route keys in
    # stages through progressively narrower bands of ranges, and send results back the same way.
    bands = [1]
    while bands[0] * _PACKETS_PER_GROUP < num_ranges:
        bands.insert(0, bands[0] * _PACKETS_PER_GROUP)
    return_bands = [*bands[-2::-1], 0]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                [shard] = batch.slice(row_idx, 1).to_pylist()
                columns, range_ids = extract_keys(shard)
                starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
                sizes = np.diff(starts, append=len(range_ids))
                runs = np.array(
                    [np.full(len(starts), shard["shard"]), range_ids[starts], sizes]
                )
                yield from _build_packets(
                    runs, np.array(columns), bands[0]
                ).to_batches()

    def build_responses(packets: pa.Table) -> pa.Table:
        runs, columns = _contents(packets)
        return _build_packets(
            runs, process_range(int(runs[1, 0]), columns)[None], return_bands[0]
        )

    def apply_responses(shard: pa.Table, packets: pa.Table) -> pa.Table:
        results = np.empty(0, np.int64)
        if packets.num_rows:
            runs, columns = _contents(packets)
            [results] = _reorder_runs(columns, runs[2], np.argsort(runs[1]))
        return finalize_shard(shard.to_pylist()[0], results)

    requests = reduce(
        _forward_packets, bands[1:], shards.mapInArrow(build_requests, _PACKET_SCHEMA)
    )
    responses = requests.groupBy("target").applyInArrow(build_responses, _PACKET_SCHEMA)
    # Results are far smaller than keys. Materializing them frees the keys' disk space for the
    # next stage.
    routed_responses = materialize(
        reduce(_forward_packets, return_bands[1:], responses)
    )
    cogrouped = shards.groupBy("shard").cogroup(routed_responses.rows.groupBy("target"))
    output = materialize(cogrouped.applyInArrow(apply_responses, schema))
    routed_responses.remove()
    return output


def _forward_packets(packets: DataFrame, band: int) -> DataFrame:
    def reroute(group: pa.Table) -> pa.Table:
        return _build_packets(*_contents(group), band)

    return packets.groupBy("target").applyInArrow(reroute, _PACKET_SCHEMA)


def _build_packets(runs: np.ndarray, columns: np.ndarray, band: int) -> pa.Table:
    """Build one packet per shuffle target from columns laid out in (shard, range, size) runs.

    `band` is the number of ranges per band, or 0 to route runs back to their source shard. A band
    of n ranges is hash-partitioned by shard into n groups, so each group is the size of one range.
    """
    shard_ids, ranges, sizes = runs
    targets = shard_ids
    if band:
        targets = ranges // band * band + (
            mix64(shard_ids.view(np.uint64)) % band
        ).view(np.int64)
    order = np.argsort(targets, kind="stable")
    columns, runs, targets = (
        _reorder_runs(columns, sizes, order),
        runs[:, order],
        targets[order],
    )
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    offsets = lengths_to_offsets(runs[2])
    bounds = list(pairwise([*starts, len(targets)]))
    ascending = columns.dtype != bool
    values = (
        pack(*columns[:, offsets[a] : offsets[b]], ascending=ascending)
        for a, b in bounds
    )
    return pa.table(
        {
            "target": targets[starts],
            "runs": pa.array((pack(*runs[:, a:b]) for a, b in bounds), pa.binary()),
            "values": pa.array(values, pa.binary()),
        }
    )


def _contents(packets: pa.Table) -> list[np.ndarray]:
    return [
        np.hstack([unpack(buf.as_py()) for buf in packets[col]])
        for col in ("runs", "values")
    ]


def _reorder_runs(
    columns: np.ndarray, sizes: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Reorder the contiguous runs in `columns`, whose lengths are `sizes`, by `order`."""
    if (np.diff(order) > 0).all():
        return columns
    shifts = lengths_to_offsets(sizes)[order] - lengths_to_offsets(sizes[order])[:-1]
    return columns.take(
        np.arange(columns.shape[1]) + np.repeat(shifts, sizes[order]), axis=1
    )
