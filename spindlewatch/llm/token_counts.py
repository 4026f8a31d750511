"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths,
and all later statistics are computed from suffix sums over the histogram, without another scan.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import batch_slices
from spindlewatch.llm.frames import sanitize_utf8, materialize
from spindlewatch.llm.tokens import ID_BYTES, PORTION_BYTES, Encoder

# Lengths are bucketed into bands for summing. A text has under 2^31 tokens, so there are at most
# 2^21 bands.
_BAND_BITS = 10


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the documents (`n_docs`) of each encoded length (`n_tokens`).

    All rows are counted, including duplicates, and texts are never truncated. Null and empty texts
    have length 0. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = encoder.broadcast(docs.sparkSession)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoded = (
            get_encoder().encode(texts[part])
            for part in batch_slices(texts, PORTION_BYTES)
        )
        byte_lengths = pa.concat_arrays([pc.binary_length(ids) for ids in encoded])
        return pc.divide(byte_lengths.cast(pa.int64()), ID_BYTES)

    lengths = docs.select(count_tokens(sanitize_utf8("text")).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add the cumulative columns this module needs to a histogram, or a union of histograms.

    `docs_from` and `tokens_from` are totals over documents of at least this length, while
    `total_docs` and `total_tokens` cover all documents. `next_length` is the next larger length, or
    null. `truncated_tokens` is the token count after truncating every document to this length, and
    `quantile` is the fraction of documents that need no truncation.
    """
    counts = materialize(
        histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    ).rows
    banded = counts.withColumn("band", F.shiftright("n_tokens", _BAND_BITS))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))

    desc_window = Window.orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = (
        banded.groupBy("band")
        .agg(
            doc_sum.alias("docs"),
            token_sum.alias("tokens"),
            F.min("n_tokens").alias("shortest"),
        )
        .select(
            "band",
            (F.sum("docs").over(desc_window) - F.col("docs")).alias("docs_above"),
            (F.sum("tokens").over(desc_window) - F.col("tokens")).alias("tokens_above"),
            F.lag("shortest").over(desc_window).alias("shortest_above"),
            F.sum("docs").over(full_window).alias("total_docs"),
            F.sum("tokens").over(full_window).alias("total_tokens"),
        )
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = banded.join(band_totals, "band").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + doc_sum.over(band_window)).alias("docs_from"),
        (F.col("tokens_above") + token_sum.over(band_window)).alias("tokens_from"),
        "total_docs",
        "total_tokens",
        F.coalesce(F.lag("n_tokens").over(band_window), "shortest_above").alias(
            "next_length"
        ),
    )
    return suffix_sums.withColumns(
        {
            "truncated_tokens": F.expr(
                "total_tokens - tokens_from + n_tokens * docs_from"
            ),
            "quantile": F.expr("(total_docs - docs_from + n_docs) / total_docs"),
        }
    )


def length_quantiles(suffix_sums: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the nearest-rank document length for each quantile (`share`) between 0 and 1."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("A share must lie between 0 and 1")
    decimals = F.array(*(F.lit(Decimal(str(q))) for q in quantiles)).cast(
        "array<decimal(16,15)>"
    )
    return (
        suffix_sums.withColumn("share", F.explode(decimals))
        .withColumn(
            "longer", F.expr("total_docs - greatest(ceil(share * total_docs), 1)")
        )
        .filter("docs_from - n_docs <= longer AND longer < docs_from")
        .select(F.col("share").cast("double"), "n_tokens")
    )


def truncated_totals(
    suffix_sums: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Count the documents truncated and the tokens kept and lost at each context limit.

    If `limits` is None, return a row for every limit from 0 to the longest document's length.
    """
    min_limit = F.when(F.col("docs_from") == F.col("total_docs"), 0).otherwise(
        F.col("n_tokens")
    )
    if limits is None:
        row_limits = F.sequence(
            min_limit, F.coalesce(F.col("next_length") - 1, "n_tokens")
        )
    else:
        row_limits = F.filter(
            F.lit(list(limits)).cast("array<long>"),
            lambda limit: (limit >= min_limit)
            & (limit < F.coalesce("next_length", limit + 1)),
        )
    n_intact = F.expr("IF(context_limit >= n_tokens, n_docs, 0)")
    docs_cut = F.col("docs_from") - n_intact
    n_lost = (
        F.col("tokens_from")
        - n_intact * F.col("n_tokens")
        - docs_cut * F.col("context_limit")
    )
    return suffix_sums.withColumn("context_limit", F.explode(row_limits)).select(
        "context_limit",
        docs_cut.alias("docs_cut"),
        (F.col("total_tokens") - n_lost).alias("tokens_kept"),
        n_lost.alias("tokens_lost"),
    )
