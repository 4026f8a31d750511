"""Tests for SimHash, the trie join and connected components against an all-pairs reference."""

import random

import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.components import connected_components
from spindlewatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from spindlewatch.llm.trie_join import find_near_duplicate_edges
from tests.llm.support import (
    make_corpus,
    reference_connected_components,
    reference_fingerprint,
    random_text,
    read_stored_rows,
    make_df,
)

LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\x0b\x0c\r\n"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "ONE\ntwo"),
    (7, "Ü x y\x1cz"),
    (8, "ü x y\x1cz"),
    (9, LONG_TEXT),
    (-10, LONG_TEXT + " and more"),
    (11, "again again again again again"),
    (11, "again again again again again"),
]


def test_assigns_fingerprints_and_groups_to_edge_case_texts(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_ROWS
    }
    groups = reference_connected_components(fingerprints, 3)
    actual = near_duplicate_groups(
        make_corpus(spark, [*EDGE_CASE_ROWS, (None, "one"), (None, "x")])
    ).collect()
    rows_with_id = sorted(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in actual
        if doc_id
    )
    assert rows_with_id == sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.component_id for row in actual if row.doc_id is None} == {4, None}
    assert (groups[3], groups[6], groups[8], groups[9]) == (1, 5, 8, -10)


@pytest.mark.parametrize(
    "distance, task_size", [(3, 1000), (3, 12), (0, 1000), (6, 1000)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_size):
    rng = random.Random(distance)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(rng.choice([58, 64])) for _ in range(150)),
    ]
    for _ in range(400):
        bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = dict(enumerate(set(values)))
    signed_rows = [
        (unsigned - (unsigned >> 63 << 64), node)
        for node, unsigned in fingerprints.items()
    ]
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint long, id long", signed_rows), distance, task_size
    )
    expected = {
        node: root
        for node, root in reference_connected_components(fingerprints, distance).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_long_shuffled_chain_forms_single_component(spark):
    ids = random.Random(0).sample(range(40), 40)
    edges_df = make_df(
        spark,
        "high long, low long",
        [(max(pair), min(pair)) for pair in zip(ids, ids[1:])],
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -10,
        1,
        4,
        5,
        7,
        8,
        11,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_simhash_query_formats_fingerprints_as_hex(spark, small_data):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, 3).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, small_data).collect())
    ) == sorted(expected)
