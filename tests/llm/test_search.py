"""Tests for top-k search against brute-force scoring with arbitrary-precision integers."""

import math
from operator import mul

import numpy as np
import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.search import quantize, top_k
from tests.llm.support import read_stored_rows, make_df, with_clashes


def clamped_dot_product(a, b):
    return max(1 - 2**63, min(sum(map(mul, a, b)), 2**63 - 1))


def reference_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-clamped_dot_product(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def search(spark, query_rows, rows, **options):
    input_dfs = (
        make_df(spark, "vec_id long, vector array<long>", data)
        for data in (query_rows, rows)
    )
    return sorted(map(tuple, top_k(*map(with_clashes, input_dfs), **options).collect()))


@pytest.mark.parametrize(
    "low, high, lists",
    [
        (-1000, 1000, 2),
        (-1, 2, 3),
        (10**8, 10**8 + 3, 2),
        (-9, 9, 20),
        (-(2**63), 2**62, 2),
    ],
    ids=[
        "spread",
        "many ties",
        "closer than floats can tell",
        "many lists",
        "beyond a long",
    ],
)
def test_top_k_matches_brute_force(spark, low, high, lists):
    rows = list(
        enumerate(np.random.default_rng(0).integers(low, high, (400, 7)).tolist())
    )
    query_rows = [*rows[::20], (-1, [-high] * 7)]
    assert search(spark, query_rows, rows, k=5, lists=lists) == reference_top_k(
        query_rows, rows, 5
    )


def test_handles_multiple_query_blocks_and_skew_from_duplicate_vectors(spark):
    vectors = (
        np.random.default_rng(1).integers(-50, 50, (400, 4)).tolist() + [[60] * 4] * 200
    )
    rows = list(enumerate(vectors))
    assert search(spark, rows, rows, block_bytes=10_000) == reference_top_k(
        rows, rows, 10
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-4]),
        (3, []),
        (4, [0, 0, 0, 9]),
        (5, [2, 2]),
        (5, [2, 2]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    assert search(spark, rows, rows) == reference_top_k(valid_rows[:-1], valid_rows, 10)


def test_handles_empty_inputs(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark, "x array<float>", [([0.5, -1e-9, math.nan, -math.inf, 1e30],), (None,)]
    )
    actual = [row[0] for row in df.select(quantize("x")).collect()]
    assert actual == [[512, -1, None, None, 2**63 - 1], None]


def test_nearest_vectors_uses_every_hundredth_embedding_as_query(spark, small_data):
    embeddings = read_stored_rows(small_data, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = reference_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, small_data).collect()))
        == expected
    )
