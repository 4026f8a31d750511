"""Tests for the ordinal quality model: parameter recovery and grading of held-out documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.quality import (
    fit_cumulative_link,
    fit_quality_model,
    grade_documents,
    filter_by_grade,
)
from tests.llm.support import make_corpus, random_text, make_df


def ratings(spark, rows):
    return make_df(spark, "doc_id long, grade int", rows)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0.5, 1]
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = (*np.nonzero(features), features.ravel())
    fitted_params = np.concatenate(
        fit_cumulative_link(sparse_features, 3, labels, grades=4)
    )
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.08)


def test_keeps_clean_and_rejects_low_quality_or_toxic_held_out_documents(spark):
    # In smaller samples, most toxic terms in the rarer languages occur at most once.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.withColumn("grade", F.expr("quality + 1 - toxic"))
    model = fit_quality_model(docs_df, ratings_df.where("doc_id % 4 > 0"), grades=3)
    held_out_df = docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id")
    predictions = grade_documents(held_out_df, model, min_grade=2).toPandas()
    assert predictions[predictions.grade == 2].keep.mean() >= 0.99
    assert predictions[predictions.quality == 0].keep.mean() <= 0.02
    assert predictions[predictions.toxic == 1].keep.mean() <= 0.2
    assert predictions.groupby("grade").expected_grade.mean().is_monotonic_increasing


def test_rejects_unseen_variants_of_known_toxic_term(spark):
    # Words starting with "zonk" are placeholders for variants of a toxic term.
    docs_df = make_corpus(
        spark,
        [
            (n, random_text(n, 40) + f" zonk{random_text(-n, 1)}" * (n % 2))
            for n in range(140)
        ],
    )
    model = fit_quality_model(
        docs_df, ratings(spark, [(n, 1 - n % 2) for n in range(120)]), grades=2
    )
    filtered_df = filter_by_grade(docs_df.where("doc_id >= 120"), model, min_grade=1)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(120, 140, 2)
    )


def test_handles_edge_case_documents_and_ratings(spark):
    # The word "zonk" is a placeholder for a toxic term.
    rows = [(n, random_text(n, 40) + " zonk" * (n % 2)) for n in range(120)]
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, "?!"),
        (None, random_text(1, 40)),
        rows[0],
    ]
    docs_df = make_corpus(
        spark, [*rows, *edge_case_rows, (203, random_text(2, 40) * 5000 + " zonk")]
    )
    rating_rows = [
        *((n, 1 - n % 2) for n in range(120)),
        (1, 1),
        (2, None),
        (4, 9),
        (200, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df, ratings(spark, rating_rows), grades=2, max_examples=100
    )
    graded_df = grade_documents(
        docs_df.withColumn("keep", F.lit("earlier")), model, min_grade=1
    )
    assert graded_df.columns == [
        *docs_df.columns,
        "expected_grade",
        "tail_probability",
        "keep",
    ]
    rows_by_id = {row.doc_id: row for row in graded_df.collect()}
    assert [rows_by_id[n].expected_grade for n in (200, 201, 202)] == [0, 0, 0]
    filtered_df = filter_by_grade(docs_df, model, min_grade=1)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        *range(0, 120, 2),
    ]


@pytest.mark.parametrize("given", [[], [(1, 2), (2, 2)]])
def test_keeps_all_documents_when_trained_without_low_ratings(spark, given):
    docs_df = make_corpus(spark, [(1, "some words"), (2, "more"), (3, "unseen")])
    model = fit_quality_model(docs_df, ratings(spark, given), grades=3)
    assert filter_by_grade(docs_df, model, min_grade=2).count() == 3
    assert grade_documents(make_corpus(spark, []), model, min_grade=2).isEmpty()


def test_grade_filter_evaluates_scoring_udf_once(spark, small_data):
    filtered_df = queries.quality_grades(spark, small_data).where("keep")
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
