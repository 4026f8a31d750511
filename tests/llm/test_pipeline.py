"""End-to-end tests for the five-stage pipeline on the sample corpus plus synthetic documents."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spindlewatch.llm.frames import materialize
from spindlewatch.llm.queries import read_table
from tests.llm.support import read_stored_rows, with_clashes

ORIGINAL, COPY, NEAR_COPY, QUOTING, LEAKING, SHOUTING, INSULTING, NULL, CLEAN = range(
    9001, 9010
)


def write_corpus(output_dir: Path, source_dir: str, documents: pa.Table) -> str:
    pq.write_table(documents, output_dir / "documents.parquet")
    for table_name in ("labels", "benchmark"):
        os.symlink(
            f"{source_dir}/{table_name}.parquet", output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(medium_data):
    """Return synthetic texts by doc ID, built by reversing the word order of clean documents."""
    texts = dict(read_stored_rows(medium_data, "documents", "doc_id", "text"))
    labels = read_stored_rows(medium_data, "labels", "doc_id", "quality", "toxic")
    clean_texts = {
        texts[doc_id][:400]: texts[doc_id]
        for doc_id, quality, toxic in labels
        if quality and not toxic
    }
    reversed_words = [
        text.split()[::-1]
        for text in sorted(clean_texts.values(), key=len, reverse=True)[:4]
    ]
    first, second, third, fourth = map(" ".join, reversed_words)
    (benchmark_text,), *_ = read_stored_rows(medium_data, "benchmark", "text")
    return {
        ORIGINAL: first,
        COPY: first,
        NEAR_COPY: f"{first} indeed",
        QUOTING: f"{second} {' '.join(reversed_words[0][100:170])}",
        LEAKING: f"{third} {benchmark_text.replace(' ', '  ')}",
        SHOUTING: "!! ".join(reversed_words[1][:300]).upper(),
        INSULTING: f"{' '.join(reversed_words[2][:200:2])} idiot moron clown",
        NULL: None,
        CLEAN: fourth,
    }


def test_each_stage_removes_only_expected_content(
    spark, medium_data, planted, tmp_path
):
    base_table = pq.read_table(f"{medium_data}/documents.parquet")
    extra_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in planted.items()]
    input_table = pa.concat_tables(
        [
            base_table,
            pa.Table.from_pylist(extra_rows + extra_rows[-1:], base_table.schema),
        ]
    )
    data_dir = write_corpus(tmp_path, medium_data, input_table)

    docs_df = with_clashes(read_table(spark, data_dir, "documents"))
    columns = docs_df.columns
    remaining_ids = set(planted)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir)).rows
        assert docs_df.columns == columns
        rows = docs_df.filter(f"doc_id >= {ORIGINAL}").orderBy("doc_id").collect()
        dropped_by_stage.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in rows})
        )
    assert dropped_by_stage == [
        {SHOUTING, INSULTING, NULL},
        {COPY, NEAR_COPY},
        set(),
        {LEAKING},
    ]
    original_row, quoting_row, clean_row = rows
    assert (original_row.text, clean_row.text) == (planted[ORIGINAL], planted[CLEAN])
    assert len(quoting_row.text.split()) == len(planted[QUOTING].split()) - 70
    assert quoting_row.n_chars == len(quoting_row.text)

    packed_df = corpus_pipeline.run_pipeline(spark, data_dir)
    first_chunks_df = packed_df.filter("piece = 0").select("doc_id")
    assert sorted(first_chunks_df.collect()) == sorted(
        docs_df.select("doc_id").collect()
    )
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()


def test_handles_empty_corpus(spark, medium_data, tmp_path):
    empty_table = pq.read_table(f"{medium_data}/documents.parquet").slice(0, 0)
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, medium_data, empty_table)
    ).isEmpty()
