"""Exact top-k inner product search using the three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into m slices. Each slice yields one *list* of partial scores per query,
and a vector's score is the sum of its m entries.

1. Each task selects the top entries of its local lists. Partial scores may be negative, so it
   computes their full scores. The k-th best overall is a lower bound, the query's *cutoff*.
2. The cutoffs are broadcast. A vector that meets a cutoff must score at least cutoff / m in some
   list, so entries below that uniform threshold can be pruned.
3. The other lists' entries are looked up for the remaining candidates only. Scores that may meet
   the cutoff are recomputed in exact integer arithmetic, and Spark ranks them.

The lists are single-precision matrix products, and every comparison accounts for rounding error.
Vectors are never shuffled: a task emits at most k rows per query, even if all scores tie.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import lengths_to_offsets
from spindlewatch.llm.frames import materialize

_TILE_QUERIES = 256
_TILE_VECTORS = 4096
_RESCORE_BATCH_SIZE = 1 << 20
_QUERIES_PER_BLOCK = 1 << 16
_MAX_SCORE = 2**63 - 1
# Scale partial scores by this factor so that even the largest vectors do not overflow float32.
_LIST_SCALE = 2.0**-40

# Row (query) and column (vector) indices of the entries selected from a tile.
_Entries = tuple[np.ndarray, np.ndarray]


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x); null and non-finite values become null."""
    doubles = F.transform(embedding, lambda x: x.cast("double"))
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the top k vectors per query by inner product, excluding self-matches.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. The output has
    `query_id`, a 1-based `rank`, `vec_id` and `score`. Queries are broadcast in blocks of about
    `block_bytes`, and each block scans the vectors twice.

    Ties are broken by ascending `vec_id`, and a query with fewer than k candidates returns them
    all. Shorter vectors are zero-padded. Rows with a null id, vector or component are skipped.
    Scores that overflow a long are clamped to +/-(2^63 - 1). Candidates are not deduplicated;
    queries are deduplicated by id, keeping the smallest vector.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    vectors = _filter_valid_vectors(vectors)
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    ).rows
    num_queries, dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = (
        max(
            8 * num_queries * (dim or 0) // block_bytes,
            num_queries // _QUERIES_PER_BLOCK,
        )
        + 1
    )
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    results = (
        _search(queries.filter(block_id == n), vectors, k, lists)
        for n in range(num_blocks)
    )
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _search(queries: DataFrame, vectors: DataFrame, k: int, lists: int) -> DataFrame:
    sc = vectors.sparkSession.sparkContext
    block = queries.toArrow().sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    broadcast_queries = sc.broadcast(
        (query_ids, _to_matrix(block["vector"].combine_chunks()))
    )

    def rank_candidates(choose: Callable) -> DataFrame:
        scan = partial(_scan, broadcast_queries, choose, k, lists)
        scored_df = vectors.mapInArrow(scan, "query_id long, vec_id long, score long")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return scored_df.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )

    kth_best = rank_candidates(partial(_top_list_entries, k)).filter(F.col("rank") == k)
    kth_best = kth_best.filter(F.col("score") > -_MAX_SCORE).toArrow()
    cutoffs = np.full(len(query_ids), -np.inf)
    cutoffs[np.searchsorted(query_ids, kth_best["query_id"].to_numpy())] = kth_best[
        "score"
    ].to_numpy()
    broadcast_cutoffs = sc.broadcast(cutoffs)
    result_df = materialize(
        rank_candidates(partial(_entries_above_threshold, broadcast_cutoffs))
    ).rows
    broadcast_queries.unpersist()
    broadcast_cutoffs.unpersist()
    return result_df


def _top_list_entries(
    k: int, partials: np.ndarray, tile: slice, error: np.ndarray
) -> _Entries:
    """Select the top k + 1 entries of each list, since one may be a self-match."""
    depth = min(k + 1, partials.shape[2])
    selected = np.zeros(partials.shape[1:], bool)
    for scores in partials:
        np.put_along_axis(
            selected, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return np.nonzero(selected)


def _entries_above_threshold(
    cutoffs: Broadcast, partials: np.ndarray, tile: slice, error: np.ndarray
) -> _Entries:
    """Select the candidates that pass the uniform threshold in any list and may meet the cutoff."""
    cutoff = (cutoffs.value[tile] - error) * _LIST_SCALE
    threshold = np.nextafter((cutoff / len(partials)).astype(np.float32), -np.inf)
    rows, columns = np.nonzero((partials >= threshold[:, None]).any(axis=0))
    meets_cutoff = partials[:, rows, columns].sum(axis=0, dtype=float) >= cutoff[rows]
    return rows[meets_cutoff], columns[meets_cutoff]


def _scan(
    shared: Broadcast,
    choose: Callable,
    k: int,
    lists: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's top k per query among the candidates selected by `choose`."""
    query_ids, queries = shared.value
    dim = queries.shape[1]
    norms = np.linalg.norm(queries, axis=1)
    query_slices = np.array_split(
        queries.astype(np.float32) * _LIST_SCALE, lists, axis=1
    )
    # A score's rounding error is bounded by this value times the norm of the vector.
    error_bounds = norms * (dim + lists + 2) * 2.0**-23
    tiles = [
        slice(start, start + _TILE_QUERIES)
        for start in range(0, len(queries), _TILE_QUERIES)
    ]
    top_matches = [np.empty((3, 0), np.int64) for _ in tiles]
    chunks = (
        b.slice(start, _TILE_VECTORS)
        for b in batches
        for start in range(0, len(b), _TILE_VECTORS)
    )
    for chunk in chunks:
        vec_ids = chunk["vec_id"].to_numpy()
        vectors = _to_matrix(chunk["vector"], dim)
        vector_slices = np.array_split(vectors.astype(np.float32), lists, axis=1)
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for i, tile in enumerate(tiles):
            partials = np.stack(
                [q[tile] @ v.T for q, v in zip(query_slices, vector_slices)]
            )
            rows, columns = choose(partials, tile, error_bounds[tile] * max_norm)
            fits_int64 = norms[tile].max() * max_norm < _MAX_SCORE / 2
            tile_queries = queries[tile] if fits_int64 else queries[tile].astype(object)
            scores = _exact_scores(tile_queries, rows, vectors, columns)
            matches = np.stack([query_ids[tile][rows], vec_ids[columns], scores])
            top_matches[i] = _top_k_per_query(
                np.hstack([top_matches[i], matches[:, matches[0] != matches[1]]]), k
            )
    for matches in top_matches:
        yield pa.record_batch(
            list(np.ascontiguousarray(matches)), ["query_id", "vec_id", "score"]
        )


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = _RESCORE_BATCH_SIZE // (queries.shape[1] + 1) + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products = queries[rows[batch]] * vectors[columns[batch]]
        scores[batch] = products.sum(axis=1).clip(-_MAX_SCORE, _MAX_SCORE)
    return scores


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = matches
    matches = matches[:, np.lexsort((vec_ids, -scores, query_ids))]
    return matches[
        :, np.arange(len(vec_ids)) - np.searchsorted(matches[0], matches[0]) < k
    ]


def _to_matrix(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim` (default: the maximum length)."""
    lengths = vectors.value_lengths().to_numpy()
    dim = lengths.max(initial=0) if dim is None else dim
    has_value = np.arange(dim) < lengths[:, None]
    flat_indices = lengths_to_offsets(lengths)[:-1, None] + np.arange(dim)
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()[flat_indices[has_value]]
    return matrix
