"""Seeded sampling, splitting and noise injection. Results depend on row keys, not row order."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.draws import SEED, random_bits, uniform
from spindlewatch.functions.numbers import (
    MEASUREMENT_PLACES,
    round_half_even,
    integer_divide,
)
from spindlewatch.operators.ordered import top_n_rows
from spindlewatch.schemas import LABEL
from spindlewatch.session import materialize

# The fraction of examples held out, the temperature sensor precision in degrees, and the
# fraction of tool wear values lost in transmission.
TEST_FRACTION = 0.2
TEMPERATURE_NOISE = 0.05
WEAR_DROPOUT_RATE = 0.01

TRAIN, TEST = "train", "test"

_BUCKETS_PER_TASK = 8


def sample_rows(
    df: DataFrame, count: int, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample `count` rows (all if there are fewer) without replacement, numbered in `draw`."""
    randomized = df.withColumn("_bits", random_bits(key, "sample", seed))
    sampled = top_n_rows(randomized, ["_bits", *key], count, descending=False)
    return sampled.select(F.col("position").alias("draw"), *df.columns)


def sample_distinct(
    df: DataFrame, count: int, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample like `sample_rows`, treating rows with the same key as duplicates that count once.

    The input is read once, and each task emits only the rows with its lowest random values.
    """
    rank = F.dense_rank().over(Window.orderBy(random_bits(key, "sample", seed), *key))
    return df.select(rank.alias("draw"), "*").filter(F.col("draw") <= count).distinct()


def stratified_split(
    examples: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, assigning exactly ceil(n * test_share) of each group's n examples to test.

    Test rows are allocated to labels proportionally. A leftover row goes to the label with the
    larger remainder, or to label 0 on a tie. `key` must uniquely identify each example.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    permutation = _BucketedPermutation(examples, LABEL, key, by, seed)
    numerator, denominator = (
        Fraction(test_share).limit_denominator(10_000).as_integer_ratio()
    )
    size = F.col("_size").cast("decimal(18)")
    test_size = integer_divide(
        size * numerator + denominator - 1, F.lit(denominator)
    ).cast("decimal(18)")
    # With two labels, the larger remainder is the one above 0.5, so a label's quota is its share
    # of the test size, rounded half up for label 0 and half down for label 1.
    quota = integer_divide(
        2 * test_size * F.col("_side_size") + size - F.col(LABEL), 2 * size
    )
    remaining_quota = (quota - F.col("_offset")).alias("_left")
    test_buckets = permutation.buckets.select(
        *permutation.bucket_key, "_rows", remaining_quota
    ).filter("_left > 0")

    # Buckets are assigned whole. Only the one spanning a quota boundary is shuffled and sorted.
    joined = permutation.rows.join(
        materialize(test_buckets), permutation.bucket_key, "left"
    )
    is_boundary = F.coalesce(F.col("_left") < F.col("_rows"), F.lit(False))

    def assign_split(df: DataFrame, is_test: Column) -> DataFrame:
        return df.select(
            *examples.columns, F.when(is_test, TEST).otherwise(TRAIN).alias("split")
        )

    boundary_rows = assign_split(
        joined.filter(is_boundary), permutation.place <= F.col("_left")
    )
    return assign_split(joined.filter(~is_boundary), F.isnotnull("_left")).unionByName(
        boundary_rows
    )


def assign_stratified_folds(
    examples: DataFrame, key: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold`, assigning each label's examples round-robin in random order."""
    fold = (F.col("_rank") % num_folds + 1).cast("int").alias("fold")
    return (
        _BucketedPermutation(examples, LABEL, key, (), seed)
        .ranked()
        .select(*examples.columns, fold)
    )


def shuffle_columns(
    df: DataFrame, columns: Sequence[str], key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a `shuffled` struct holding `columns`, randomly permuted across all rows."""
    duplicated = df.withColumn("_gives", F.explode(F.lit([0, 1])))
    ranked = _BucketedPermutation(duplicated, "_gives", key, (), seed).ranked()
    permuted = ranked.filter("_gives = 1").select(
        "_rank", F.struct(*columns).alias("shuffled")
    )
    return (
        ranked.filter("_gives = 0")
        .join(permuted, "_rank")
        .select(*df.columns, "shuffled")
    )


def add_jitter(
    value: Column, key: Sequence[str], salt: str, amplitude: float, seed: int = SEED
) -> Column:
    """Add uniform noise within +/- `amplitude`, independent per salt, and round to two decimals."""
    noise = (2 * uniform(key, f"jitter:{salt}", seed) - 1) * amplitude
    return round_half_even(value + noise, MEASUREMENT_PLACES)


def jitter_sensors(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    amplitude: float = TEMPERATURE_NOISE,
    seed: int = SEED,
) -> DataFrame:
    """Add independent noise to each of the columns."""
    return df.withColumns(
        {c: add_jitter(F.col(c), key, c, amplitude, seed) for c in columns}
    )


def mask_values(
    df: DataFrame,
    column: str,
    key: Sequence[str],
    rate: float = WEAR_DROPOUT_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Set `column` to null with probability `rate` and flag the affected rows in `masked`."""
    flagged = df.withColumn("masked", uniform(key, f"mask:{column}", seed) < rate)
    return flagged.withColumn(column, F.when(~F.col("masked"), F.col(column)))


def degrade_sensors(df: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Simulate temperature sensor noise and tool wear dropout on rows in Celsius."""
    noisy = jitter_sensors(
        df, ["air_temperature_c", "process_temperature_c"], key, seed=seed
    )
    return mask_values(noisy, "tool_wear_min", key, seed=seed)


class _BucketedPermutation:
    """A random permutation of each group's rows, stratified by the 0/1 column `stratum_col`.

    Random bits distribute `rows` uniformly across buckets. `buckets` holds each bucket's row count
    (`_rows`), start position (`_offset`), stratum size (`_side_size`) and group size (`_size`).
    """

    def __init__(
        self,
        df: DataFrame,
        stratum_col: str,
        key: Sequence[str],
        by: Sequence[str],
        seed: int,
    ):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = random_bits([*key, stratum_col], "shuffle", seed)
        self.rows = materialize(df).withColumns(
            {
                "_bits": bits,
                "_bucket": F.shiftright(
                    bits, 64 - (_BUCKETS_PER_TASK * num_partitions).bit_length()
                ),
                # Wrapping the join key in a struct makes the join null-safe.
                "_group": F.struct(*by) if by else F.lit(0),
            }
        )
        self.bucket_key = ["_group", stratum_col, "_bucket"]
        self.place = F.row_number().over(
            Window.partitionBy(self.bucket_key).orderBy("_bits", *key)
        )

        sizes = F.array(
            *[F.count_if(F.col(stratum_col) == value) for value in (0, 1)]
        ).alias("sizes")
        counts = self.rows.groupBy("_group", "_bucket").agg(
            F.count("*").alias("both"), sizes
        )
        stratum_window = Window.partitionBy("_group", stratum_col)
        self.buckets = counts.select(
            "*", F.posexplode("sizes").alias(stratum_col, "_rows")
        ).select(
            *self.bucket_key,
            "_rows",
            (
                F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(stratum_window).alias("_side_size"),
            F.sum("both").over(stratum_window).alias("_size"),
        )

    def ranked(self) -> DataFrame:
        """Return the rows with a 0-based `_rank`: the bucket offset plus the position within it."""
        numbered = self.rows.withColumn("_place", self.place).join(
            self.buckets, self.bucket_key
        )
        return numbered.withColumn("_rank", F.col("_offset") + F.col("_place") - 1)
