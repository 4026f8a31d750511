"""Tests for sampling, splits, noise and masking: exact sizes, no bias and row-order independence."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewatch.operators import sampling
from spindlewatch.queries import preparation
from spindlewatch.queries.fleet import Fleet
from tests.support import assert_same_rows, run_sql, values


def _make_examples(spark, num_normal, num_failed):
    return spark.range(num_normal + num_failed).selectExpr(
        "id", f"int(id >= {num_normal}) as has_failed"
    )


def _allocate_by_largest_remainder(sizes):
    total_rows = sum(sizes)
    test_size = math.ceil(total_rows / 5)
    quotas, remainders = map(
        list, zip(*(divmod(test_size * size, total_rows) for size in sizes))
    )
    quotas[remainders.index(max(remainders))] += test_size - sum(quotas)
    return quotas


@pytest.mark.parametrize(
    "sizes", [(1, 0), (0, 3), (1, 1), (1, 2), (7, 7), (97, 4), (9610, 390)]
)
def test_split_allocates_test_set_by_largest_remainder(spark, sizes):
    split_df = sampling.stratified_split(_make_examples(spark, *sizes), ["id"])
    counts = Counter(values(split_df, "split", "has_failed"))
    assert [
        counts["test", label] for label in (0, 1)
    ] == _allocate_by_largest_remainder(sizes)
    assert counts.total() == sum(sizes)


def test_groups_are_split_independently(spark):
    df = _make_examples(spark, 90, 13).withColumn(
        "group", F.nullif(F.col("id") % 2, F.lit(1))
    )
    test_df = sampling.stratified_split(df, ["id"], by=["group"]).where(
        "split = 'test'"
    )
    counts = Counter(values(test_df, "group", "has_failed"))
    for group, sizes in {0: (45, 7), None: (45, 6)}.items():
        assert [
            counts[group, label] for label in (0, 1)
        ] == _allocate_by_largest_remainder(sizes)


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_ids(df, seed):
        split_df = sampling.stratified_split(df, ["id"], seed=seed)
        return values(split_df.where("split = 'test'"), "id")

    df = _make_examples(spark, 4800, 200)
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.repartition(5), 42) != get_test_ids(df, 43)
    assert all(
        150 < count < 250 for count in Counter(n // 1000 for n in test_ids).values()
    )


def test_remainder_rows_go_to_lowest_numbered_folds(spark):
    folds_df = sampling.assign_stratified_folds(_make_examples(spark, 10, 5), ["id"], 3)
    counts = Counter(values(folds_df, "has_failed", "fold"))
    assert [counts[label, fold] for label in (0, 1) for fold in (1, 2, 3)] == [
        4,
        3,
        3,
        2,
        2,
        1,
    ]


def test_samples_without_replacement_up_to_input_size(spark):
    sample = values(sampling.sample_rows(spark.range(1000), 10, ["id"]), "draw", "id")
    repartitioned_df = spark.range(1000).repartition(3)
    assert sample == values(
        sampling.sample_rows(repartitioned_df, 10, ["id"]), "draw", "id"
    )
    assert [draw for draw, _ in sample] == list(range(1, 11))
    assert len({row_id for _, row_id in sample}) == 10
    assert values(sampling.sample_rows(spark.range(3), 10, ["id"]), "id") == [0, 1, 2]


def test_sample_query_returns_ten_distinct_readings(spark, awkward_data):
    sample_df = preparation.sample_rows(spark, awkward_data)
    assert values(sample_df, "draw") == list(range(1, 11))
    assert (
        sample_df.drop("draw").intersect(Fleet(spark, awkward_data).readings()).count()
        == 10
    )


def test_shuffle_columns_permutes_values_across_all_rows(spark):
    shuffled_df = sampling.shuffle_columns(spark.range(3000), ["id"], ["id"])
    original_ids, shuffled_ids = zip(
        *values(shuffled_df.selectExpr("id", "shuffled.id as given"), "id", "given")
    )
    assert list(original_ids) == sorted(shuffled_ids) == list(range(3000))
    assert abs(np.corrcoef(original_ids, shuffled_ids)[0, 1]) < 0.07


def test_split_query_assigns_each_labelled_reading_once(spark, awkward_data):
    split_df = preparation.stratified_split(spark, awkward_data)
    expected = run_sql(
        awkward_data,
        """WITH $readings
        SELECT udi, machine_failure AS has_failed, 1e0 + 14 * machine_failure AS class_weight
        FROM unique_readings WHERE labelled""",
    )
    assert_same_rows(split_df.drop("split"), expected)
    test_labels = values(split_df.where("split = 'test'"), "has_failed")
    quotas = _allocate_by_largest_remainder(np.bincount(expected["has_failed"]))
    assert np.bincount(test_labels).tolist() == quotas


def test_noise_is_bounded_centred_and_independent(spark, medium_data):
    noisy_pdf = (
        preparation.jitter_temperatures(spark, medium_data).toArrow().to_pandas()
    )
    readings_pdf = run_sql(
        medium_data, "WITH $readings FROM unique_readings"
    ).to_pandas()
    joined_pdf = readings_pdf.merge(
        noisy_pdf, on=["udi", "air_temperature_c", "process_temperature_c"]
    )
    assert len(joined_pdf) == len(readings_pdf) == len(noisy_pdf)
    residuals = []
    for sensor in ("air", "process"):
        assert (
            joined_pdf[f"{sensor}_noisy_c"]
            .isna()
            .equals(joined_pdf[f"{sensor}_temperature_k"].isna())
        )
        residuals.append(
            joined_pdf[f"{sensor}_noisy_c"]
            - (joined_pdf[f"{sensor}_temperature_k"] - 273.15)
        )
        assert residuals[-1].abs().max() <= 0.0551
        assert abs(residuals[-1].mean()) < 0.15 / math.sqrt(len(joined_pdf))
        assert 0.026 < residuals[-1].std() < 0.032
    assert abs(residuals[0].corr(residuals[1])) < 0.03


def test_masks_one_percent_of_tool_wear_values(spark, medium_data):
    rows = preparation.mask_tool_wear(spark, medium_data).collect()
    assert len({row.udi for row in rows}) == len(rows)
    assert all(
        row.masked_wear_min == (None if row.masked else row.tool_wear_min)
        for row in rows
    )
    stddev = math.sqrt(0.0099 * len(rows))
    assert abs(sum(row.masked for row in rows) - 0.01 * len(rows)) < 5 * stddev
