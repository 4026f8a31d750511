"""Tests for sliced running and rolling aggregates against pure Python reference results."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlewatch.operators.ordered import (
    cumulative_counts,
    top_n_rows,
    max_agg,
    min_agg,
    nearest_non_null,
    running,
    total,
    with_rolling_aggregates,
)
from spindlewatch.session import create_small_df
from tests.support import assert_same_rows, timestamp_at, setting, values

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
# Values keyed by (group, position). Heavily skewed towards group 1; null is a valid group key.
events = st.dictionaries(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, None]), st.integers(-40, 40)),
    st.none() | st.integers(-9, 9),
    min_size=30,
    max_size=120,
)


def _non_null_values(data, group, positions):
    return [data[group, p] for p in positions if data.get((group, p)) is not None]


@few_examples
@given(events)
def test_running_aggregates(spark, thin_slices, data):
    rows = [{"g": g, "p": p, "v": v} for (g, p), v in data.items()]
    value = F.col("v")
    actual_df = running(
        create_small_df(spark, rows, "g int, p int, v bigint"),
        ["g"],
        ["p"],
        before={
            "sum_before": total(value),
            "previous": nearest_non_null(value),
            "top": max_agg(value),
        },
        overall={"sum": total(value)},
        after={"next": nearest_non_null(value), "bottom": min_agg(value)},
    )
    for row in rows:
        preceding = _non_null_values(data, row["g"], range(row["p"] - 1, -41, -1))
        following = _non_null_values(data, row["g"], range(row["p"] + 1, 41))
        row["sum_before"], row["previous"] = sum(preceding), next(iter(preceding), None)
        row["top"], row["sum"] = max(preceding, default=None), sum(
            preceding + following
        ) + (row["v"] or 0)
        row["next"], row["bottom"] = next(iter(following), None), min(
            following, default=None
        )
    assert_same_rows(actual_df, rows)


@few_examples
@given(events)
def test_rolling_window_excludes_start_and_includes_end(spark, thin_slices, data):
    rows = [
        {"g": g, "p": p, "t": timestamp_at(p), "v": v} for (g, p), v in data.items()
    ]
    aggregates = {"sum": total(F.col("v")), "top": max_agg(F.col("v"))}
    df = create_small_df(spark, rows, "g int, p int, t timestamp, v bigint")
    actual_df = with_rolling_aggregates(df, ["g"], "t", 15, aggregates)
    for row in rows:
        window = _non_null_values(data, row["g"], range(row["p"] - 14, row["p"] + 1))
        row["sum"], row["top"] = sum(window), max(window, default=None)
    assert_same_rows(actual_df, rows)


def test_forward_fills_across_all_null_slices(spark, thin_slices):
    df = spark.range(200).withColumn("v", F.when(F.col("id") == 3, 7))
    actual_df = running(
        df, [], ["id"], before={"carried": nearest_non_null(F.col("v"))}
    )
    assert values(actual_df, "id", "carried") == [
        (n, 7 if n > 3 else None) for n in range(200)
    ]


def test_skewed_key_with_constant_timestamp_is_split_across_partitions(spark):
    df = spark.range(2_000_000).withColumns(
        {"machine": F.lit(1), "time": F.lit(timestamp_at(0))}
    )
    ranked_df = running(
        df, ["machine"], ["time", "id"], before={"rank": total(F.lit(1))}
    )
    partition_stats_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("rank") != F.col("id")).alias("wrong"),
    )
    # AQE would otherwise coalesce partitions this small.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        row_counts, mismatch_counts = zip(*values(partition_stats_df, "rows", "wrong"))
    assert sum(mismatch_counts) == 0
    assert max(row_counts) < sum(row_counts) / 2


def test_cumulative_counts(spark, thin_slices):
    counts_df = cumulative_counts(spark.range(40).selectExpr("id % 10 as v"), [], "v")
    actual = values(
        counts_df, "v", "rows_below", "rows_up_to", "all_rows", "distinct_values"
    )
    assert actual == [(v, 4 * v, 4 * v + 4, 40, 10) for v in range(10)]


def test_top_n_rows_are_numbered_in_sort_order(spark):
    descending_df = top_n_rows(spark.range(50), ["id"], 2, descending=True)
    assert values(descending_df, "position", "id") == [(1, 49), (2, 48)]
    ascending_df = top_n_rows(spark.range(2), ["id"], 9, descending=False)
    assert values(ascending_df, "position", "id") == [(1, 0), (2, 1)]
