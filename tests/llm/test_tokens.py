"""Tests for encoding, packing and length statistics against the tokenizer and Python references."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindlewatch.llm import queries
from spindlewatch.llm.packing import (
    best_fit_plan,
    tokenize_and_chunk,
    assemble_sequences,
    pack_chunks,
)
from spindlewatch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from spindlewatch.llm.tokens import Encoder, load_word_encoder
from tests.llm.support import (
    make_corpus,
    random_text,
    read_stored_rows,
    make_df,
    with_clashes,
)

TEXTS = [
    None,
    "",
    " \n ",
    "a " * 31,
    "a " * 32,
    "It's 1234 <|endoftext|> ΟΔΟΣ İ é ́\x1c x",
    random_text(1, 3000),
    *(random_text(seed, seed % 17) for seed in range(60)),
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


@pytest.fixture(scope="module")
def encoder():
    return load_word_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Assert (sequence_id, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sΣ́1")), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        Encoder(path, by_word=True)
    [ids] = Encoder(path).encode(pa.array(["one  two\n"])).to_pylist()
    assert (
        Tokenizer.from_file(path).decode(np.frombuffer(ids, "<u4").tolist())
        == "one  two\n"
    )


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packing_plan_matches_reference_best_fit(case):
    capacity, lengths = case
    placements = [
        (
            step.first_sequence + sequence_index,
            step.offset + slot * step.length,
            step.length,
        )
        for step in best_fit_plan(Counter(lengths * 3), capacity)
        for sequence_index, slot in (
            divmod(rank, step.per_sequence) for rank in range(step.pieces)
        )
    ]
    assert get_contiguous_sequence_lengths(placements) == reference_best_fit(
        lengths * 3, capacity
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(best_fit_plan({n: 10**12 // n + n for n in range(1, 2049)}, 2048)) < 20_000
    )


def test_packed_sequences_preserve_all_tokens(spark, encoder, ids_of):
    chunks_df = with_clashes(
        tokenize_and_chunk(make_corpus(spark, ROWS), encoder, capacity=32)
    )
    packed_df = pack_chunks(chunks_df, capacity=32)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    actual = [
        (
            row.doc_id,
            row.piece,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in rows
    ]
    expected = [
        (doc_id, start // 32, ids[start : start + 32])
        for doc_id, ids in ((doc_id, [*ids_of(text), 0]) for doc_id, text in ROWS)
        for start in range(0, len(ids), 32)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sequence_lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_best_fit([row.length for row in rows], 32)


@pytest.mark.parametrize("length", [0, 33, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_chunks(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 32
        )


def test_packing_query_reports_checksum_per_chunk(spark, small_data, ids_of):
    actual = defaultdict(list)
    for row in queries.packed_pieces(spark, small_data).orderBy("piece").collect():
        actual[row.doc_id].append((row.start, row.length, row.ids_crc32))
    for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text"):
        ids = np.array([*ids_of(text), 0], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        assert actual[doc_id] == [
            (start, len(chunk), zlib.crc32(chunk)) for start, chunk in chunks.items()
        ]


def test_computes_quantiles_and_truncated_totals_from_suffix_sums(
    spark, encoder, ids_of
):
    lengths = np.sort([len(ids_of(text)) for _, text in ROWS])
    histograms = (
        length_histogram(make_corpus(spark, rows), encoder)
        for rows in (ROWS[:30], ROWS[30:])
    )
    sums_df = with_suffix_sums(next(histograms).union(next(histograms)))
    assert {row.n_tokens: row.n_docs for row in sums_df.collect()} == Counter(
        lengths.tolist()
    )
    for row in sums_df.collect():
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == pytest.approx((lengths <= row.n_tokens).mean())

    probabilities = [0, 0.1, 0.5, 0.99, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert dict(length_quantiles(sums_df, probabilities).collect()) == dict(
        zip(probabilities, expected)
    )

    for limits in (None, [0, 5, 32, 2048, 10**9]):
        retained_tokens = {
            n: np.minimum(lengths, n).sum() for n in limits or range(lengths[-1] + 1)
        }
        expected = [
            (n, (lengths > n).sum(), count, lengths.sum() - count)
            for n, count in retained_tokens.items()
        ]
        assert (
            sorted(map(tuple, truncated_totals(sums_df, limits).collect())) == expected
        )


def test_limit_below_min_length_truncates_all_documents(spark):
    sums_df = with_suffix_sums(
        make_df(spark, "n_tokens long, n_docs long", [(5, 2), (9, 1)])
    )
    assert list(map(tuple, truncated_totals(sums_df, [3]).collect())) == [(3, 3, 9, 10)]


def test_token_lengths_query_reports_corpus_totals(spark, small_data, ids_of):
    lengths = [
        len(ids_of(text))
        for (text,) in read_stored_rows(small_data, "documents", "text")
    ]
    totals_df = queries.token_lengths(spark, small_data).select(
        "total_docs", "total_tokens"
    )
    assert set(totals_df.collect()) == {(len(lengths), sum(lengths))}


def test_handles_empty_inputs(spark, encoder):
    assert pack_chunks(tokenize_and_chunk(make_corpus(spark, []), encoder)).isEmpty()
    assert with_suffix_sums(length_histogram(make_corpus(spark, []), encoder)).isEmpty()
