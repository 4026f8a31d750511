"""Tests for the prefix-filtered join against a brute-force n-gram comparison."""

import hashlib
import random

import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_corpus,
    reference_overlap,
    random_text,
    read_stored_rows,
    make_df,
    with_clashes,
)

QUESTION = "Which of the 3 rivers runs through Zürich, and where does its water end up?"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (20, f"Quiz: {QUESTION}"),
    (3, "lonely"),
    (4, "two words"),
    (5, "just four short words"),
    (6, None),
    (7, " ?! "),
    (None, "item without id"),
    (8, "abcdefgh1ijklmnop"),
]
DOCS = [
    (1, f"Intro. {QUESTION.replace('Which', 'WHICH').replace(' ', ' - ')} Outro."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[2:12])),
    (3, " ".join(QUESTION.split()[2:12])),
    (3, "a clean text under a repeated id"),
    (4, QUESTION.replace("ü", "Ü")),
    (5, "two"),
    (6, "words lonely, lonelyish two words; just four short"),
    (7, None),
    (8, ""),
    (None, "an item without id"),
    (9, "abcdefgh2ijklmnop"),
    (10, f"{random_text(1, 100_000)} {QUESTION}"),
]


def make_benchmark(spark, items):
    return with_clashes(make_df(spark, "item_id long, text string", items))


def assert_matches_reference(spark, rows, items, max_mismatches=0):
    result_df = find_contamination(
        make_corpus(spark, rows),
        make_benchmark(spark, items),
        changed_words=max_mismatches,
    )
    actual = [
        (doc_id, n_words, list(map(tuple, spans)), ids)
        for doc_id, n_words, spans, ids in result_df.collect()
    ]
    expected = [
        (doc_id, *reference_overlap(text, items, max_mismatches))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_edge_case_documents_and_items(spark):
    assert_matches_reference(spark, DOCS, ITEMS)


@pytest.mark.parametrize("changes", [0, 2])
def test_handles_small_vocabulary_with_frequent_shingles(spark, changes):
    rng = random.Random(changes)

    def make_random_rows(count, max_words):
        return [
            (n, " ".join(rng.choices("abc", k=rng.randint(0, max_words))))
            for n in range(count)
        ]

    assert_matches_reference(
        spark, make_random_rows(40, 80), make_random_rows(25, 16), changes
    )


@pytest.mark.parametrize("rows, items", [([], ITEMS), (DOCS[:9], [])])
def test_handles_empty_inputs(spark, rows, items):
    assert_matches_reference(spark, rows, items)


def test_drops_only_contaminated_rows(spark):
    docs_df = make_corpus(spark, DOCS[:-1])
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4, 5, 7, 8, 9]


def test_overlap_query_hashes_item_ids_in_lexicographic_order(spark, small_data):
    items = read_stored_rows(small_data, "benchmark", "item_id", "text")
    texts = dict(read_stored_rows(small_data, "documents", "doc_id", "text"))
    actual = queries.benchmark_overlap(spark, small_data).collect()
    assert len(actual) == len(texts) and any(row.contaminated for row in actual)
    for row in sorted(actual, key=lambda row: (-row.n_items, row.doc_id))[:30]:
        n_words, spans, item_ids = reference_overlap(texts[row.doc_id], items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        n_matched_words = sum(end - start for start, end in spans)
        assert row[1:] == (
            n_words,
            n_matched_words,
            len(item_ids),
            digest,
            n_matched_words > 0,
        )
