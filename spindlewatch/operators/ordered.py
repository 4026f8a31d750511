"""Order-dependent calculations that stay parallel under data skew.

A window partitioned by machine sends all of that machine's rows to one task. To avoid this, a
bounded sample identifies skewed groups and the boundaries that split them into similarly sized
slices. Windows run within each slice and are merged with partial aggregates (one row per slice)
from the rest of the group. Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spindlewatch.functions.draws import SEED
from spindlewatch.functions.numbers import integer_divide
from spindlewatch.functions.times import ISO_TIMESTAMP_OPTIONS, MICROS_PER_SECOND
from spindlewatch.session import materialize

# Inputs with fewer rows than this setting are not sliced, since they fit in a single task.
SLICING_THRESHOLD_SETTING = "spark.spindlewatch.slicingThreshold"
SLICING_THRESHOLD = 400_000
MAX_SLICES = 20_000
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 when there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def product_agg(value: Column) -> MergeableAggregate:
    """Build a product aggregate that returns null when there are no values."""
    return MergeableAggregate(value, F.product, lambda a, b: F.coalesce(a * b, a, b))


def min_agg(value: Column) -> MergeableAggregate:
    """Build a minimum aggregate that returns null when there are no values."""
    return MergeableAggregate(value, F.min, F.least)


def max_agg(value: Column) -> MergeableAggregate:
    """Build a maximum aggregate that returns null when there are no values."""
    return MergeableAggregate(value, F.max, F.greatest)


def nearest_non_null(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the nearest non-null value, or null if there is none."""
    return MergeableAggregate(value, _last_non_null, F.coalesce)


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add per-group aggregates over preceding (`before`), following (`after`) or all rows.

    `order` must be unique within each group. `df` is eagerly materialized, once per call.
    """
    aggs = {
        name: (frame, agg)
        for frame, frame_aggs in (
            ("before", before),
            ("overall", overall),
            ("after", after),
        )
        for name, agg in (frame_aggs or {}).items()
    }
    base_df = materialize(df.withColumn("_slice", F.lit(0)))
    group_key = F.struct(*by) if by else F.lit(0)
    sort_key = F.struct(*by, *order)
    skewed_hashes, boundaries = _compute_slice_boundaries(
        base_df, F.xxhash64(group_key), sort_key
    )
    slice_keys = [*by, "_slice"]
    local_aggs = {
        name: _window_aggregate(agg, frame, slice_keys, order)
        for name, (frame, agg) in aggs.items()
    }
    if not boundaries:
        return base_df.withColumns(local_aggs).drop("_slice")

    is_skewed = F.xxhash64(group_key).isin(skewed_hashes)
    skewed_df = _with_slice_id(base_df.filter(is_skewed), sort_key, boundaries)
    partials_df = skewed_df.groupBy(group_key.alias("_group"), "_slice").agg(
        *[
            _partial_aggregate(agg, frame, order).alias(name)
            for name, (frame, agg) in aggs.items()
        ]
    )
    cross_slice_aggs, merged_aggs = {}, {}
    for name, (frame, agg) in aggs.items():
        local, other = F.col(name), F.col(f"_{name}")
        cross_slice_aggs[f"_{name}"] = _window_aggregate(
            replace(agg, value=local), frame, ["_group"], ["_slice"]
        )
        merged_aggs[name] = (
            F.coalesce(other, local) if frame == "overall" else agg.merge(local, other)
        )
    # Safe to broadcast: there is one row per slice of a skewed group, bounded by MAX_SLICES.
    cross_slice_df = F.broadcast(partials_df.withColumns(cross_slice_aggs).drop(*aggs))
    return (
        skewed_df.unionByName(base_df.filter(~is_skewed))
        .withColumns({**local_aggs, "_group": group_key})
        .join(cross_slice_df, ["_group", "_slice"], "left")
        .withColumns(merged_aggs)
        .select(*df.columns, *aggs)
    )


def with_rolling_aggregates(
    df: DataFrame,
    by: Sequence[str],
    time_column: str,
    seconds: int,
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add per-group rolling sums, minima and maxima over (t - seconds, t] for each row's time t.

    Timestamps must be unique within a group. A sliding frame would recompute every window from
    scratch, so time is bucketed into periods of the window length. Each window is then a prefix
    of one period plus a suffix of the previous one, both of which are running aggregates.
    """
    window_micros = seconds * MICROS_PER_SECOND
    # Emit two events per row: one when it enters the window and one when it exits a period later.
    events = df.withColumn("_entering", F.explode(F.lit([True, False])))
    event_time = F.unix_micros(time_column) + F.when(F.col("_entering"), 0).otherwise(
        window_micros
    )
    events = events.withColumns(
        {
            "_moment": event_time,
            "_period": event_time - F.pmod(event_time, window_micros),
        }
    )

    def filter_aggs(condition: Column, suffix: str) -> dict[str, MergeableAggregate]:
        return {
            n + suffix: replace(a, value=F.when(condition, a.value))
            for n, a in aggs.items()
        }

    running_df = running(
        events,
        [*by, "_period"],
        ["_moment", "_entering"],
        before=filter_aggs(F.col("_entering"), "_entered"),
        after=filter_aggs(~F.col("_entering"), "_remaining"),
    )
    results = [
        agg.merge(
            agg.value, agg.merge(F.col(f"{name}_entered"), F.col(f"{name}_remaining"))
        ).alias(name)
        for name, agg in aggs.items()
    ]
    return running_df.filter("_entering").select(*df.columns, *results)


def cumulative_counts(
    df: DataFrame, by: Sequence[str], value: str, weight: Column | int = 1
) -> DataFrame:
    """Return each group's distinct values with exact ranks, counting each row `weight` times.

    The columns are `rows`, `rows_below` and `rows_up_to` for the value, and `all_rows` and
    `distinct_values` for its group.
    """
    counts = df.groupBy(*by, value).agg(F.sum(F.lit(weight)).alias("rows"))
    ranked = running(
        counts,
        by,
        [value],
        before={"rows_below": total(F.col("rows"))},
        overall={"all_rows": total(F.col("rows")), "distinct_values": total(F.lit(1))},
    )
    return ranked.withColumn("rows_up_to", F.col("rows_below") + F.col("rows"))


def count_quantiles_up_to(rank: Column, num_quantiles: Column) -> Column:
    """Count the quantile ranks ceil(k * all_rows / num_quantiles) that are <= `rank`.

    Applies to the output of `cumulative_counts`.
    """
    return integer_divide(rank * num_quantiles, F.col("all_rows"))


def top_n_rows(
    df: DataFrame, order: Sequence[str], limit: int, descending: bool
) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`. Each task emits only its top rows."""
    top = df.orderBy(*map(F.desc if descending else F.asc, order)).limit(limit)
    row = F.struct(*order, *[name for name in df.columns if name not in order])
    collected = top.agg(
        F.sort_array(F.collect_list(row), asc=not descending).alias("rows")
    )
    exploded = collected.select(F.posexplode("rows"))
    return exploded.select((F.col("pos") + 1).alias("position"), "col.*")


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _window_aggregate(
    agg: MergeableAggregate, frame: str, by: Sequence[str], order: Sequence[str]
) -> Column:
    # Spark extends an unbounded-preceding frame in constant time per row, so following rows are
    # aggregated as preceding rows in reverse sort order.
    window = Window.partitionBy(*by).orderBy(
        *map(F.desc if frame == "after" else F.asc, order)
    )
    end = Window.unboundedFollowing if frame == "overall" else -1
    result = agg.aggregate(agg.value).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )
    return F.zeroifnull(result) if agg.aggregate is F.sum else result


def _partial_aggregate(
    agg: MergeableAggregate, frame: str, order: Sequence[str]
) -> Column:
    if agg.aggregate is not _last_non_null:
        return agg.aggregate(agg.value)
    select_by = F.max_by if frame == "before" else F.min_by
    return select_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))


def _compute_slice_boundaries(
    df: DataFrame, group_hash: Column, sort_key: Column
) -> tuple[list[int], list[str]]:
    """Return the hashes of groups larger than one slice and their sorted boundaries as JSON."""
    conf = df.sparkSession.conf
    num_rows = df.count()
    threshold = int(conf.get(SLICING_THRESHOLD_SETTING, str(SLICING_THRESHOLD)))
    if num_rows < threshold:
        return [], []
    num_tasks = min(
        int(conf.get("spark.sql.shuffle.partitions")), 2 * num_rows // threshold
    )
    num_slices = min(_SLICES_PER_TASK * num_tasks, MAX_SLICES)
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = (
        df.sample(min(1.0, sample_size / num_rows), SEED)
        .orderBy(sort_key)
        .limit(2 * sample_size)
    )
    sample_keys = sample.select(group_hash, F.to_json(sort_key, ISO_TIMESTAMP_OPTIONS))
    skewed_hashes, boundaries = [], []
    for key, group_rows in groupby(sample_keys.collect(), itemgetter(0)):
        if boundary_rows := list(group_rows)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]:
            skewed_hashes.append(key)
            boundaries += [boundary for _, boundary in boundary_rows]
    return skewed_hashes, boundaries


def _with_slice_id(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Set `_slice`, which must start at 0, to the number of boundaries <= the row's sort key."""
    df = df.withColumn("_position", sort_key)
    array_type = ArrayType(df.schema["_position"].dataType)
    # Binary search, unrolled so it runs in generated code. Each step sets one bit of the slice ID.
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, ISO_TIMESTAMP_OPTIONS),
            "_slice",
        )
        bit_value = F.when(midpoint <= F.col("_position"), 1).otherwise(0)
        df = df.withColumn("_slice", 2 * F.col("_slice") + bit_value)
    return df.drop("_position")
