"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.repeats import find_repeats, remove_repeats
from spindlewatch.llm.shards import pack, unpack
from tests.llm.support import (
    make_corpus,
    reference_duplicate_spans,
    random_text,
    read_stored_rows,
)

SHARED = random_text(1, 60)
EDGE_CASE_ROWS = [
    (7, f"{random_text(2, 30)} {SHARED} {random_text(3, 30)}"),
    (-3, SHARED),
    (9, SHARED),
    (9, SHARED),
    (9, random_text(4, 40)),
    (10, SHARED[:200] + "#" + SHARED[201:]),
    (11, "x" * 49),
    (12, "x" * 49),
    (13, "y" * 50),
    (14, "y" * 50),
    (15, "y" * 3000),
    (16, random_text(5, 20) * 4),
    (17, "\0" * 70 + "é" * 40),
    (18, "\0" * 55 + "©" + "é" * 30 + "è"),
    (19, "a" * 30),
    (20, "b" * 30),
    (21, "a" * 30 + "b" * 30),
    (22, None),
    (23, ""),
    (None, random_text(6, 30)),
    (2**62, random_text(6, 30) + random_text(7, 3000)),
    (2**62 + 1, random_text(7, 3000)[500:]),
]


def assert_matches_reference(spark, rows, length, **options):
    result_rows = find_repeats(make_corpus(spark, rows), length, **options).collect()
    expected = [
        (*row, spans)
        for row, spans in zip(rows, reference_duplicate_spans(rows, length))
    ]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeats))) for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_edge_case_texts_across_many_shards_and_ranges(spark, monkeypatch):
    monkeypatch.setattr("spindlewatch.llm.shards._PACKETS_PER_GROUP", 3)
    assert_matches_reference(spark, EDGE_CASE_ROWS, 50, task_size=1024)


@pytest.mark.parametrize("length", [2, 15])
def test_handles_binary_alphabet_with_frequent_prefix_ties(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 300)))) for n in range(40)]
    assert_matches_reference(spark, rows, length, task_size=512)


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 50)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    docs_df = make_corpus(
        spark,
        [row for row in EDGE_CASE_ROWS if row[0] in (-3, 10, 13, 14, 17, 18, 22, 23)],
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    texts = {row.doc_id: row.text for row in deduped_df.collect()}
    assert [texts[doc_id] for doc_id in (-3, 10, 18, 22, 23) if doc_id in texts] == [
        SHARED,
        "#",
        None,
        "",
    ]
    assert set(texts) == {-3, 10, 13, 17, 22, 23}


def test_repeated_bytes_query_reports_counts_and_digest_of_remaining_bytes(
    spark, small_data
):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, reference_duplicate_spans(rows, 50)):
        original = text.encode()
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(original), len(original) - len(remaining), len(spans), digest)
        )
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, small_data).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_pack_unpack_round_trip(size):
    columns = np.random.default_rng(0).integers(-(2**63), 2**63, (3, size))
    for ascending in (False, True):
        assert np.array_equal(unpack(pack(*columns, ascending=ascending)), columns)
