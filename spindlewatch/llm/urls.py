"""Filter URLs with rules, falling back to naive Bayes over the words in the host and path.

Hostnames often concatenate words, as in "bestcasinobonus". They are segmented with the Viterbi
algorithm and a unigram model of the corpus, so a word's learned weight applies in any hostname.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.frames import materialize

# Keywords that indicate gambling, pharmacy, adult, spam and tracking hosts.
SEED_WORDS = (
    "bets betting casino gambling jackpot poker roulette pills viagra adult escorts porn xxx "
    "malware phishing scam spam warez ads adserver"
).split()

_TOKEN_BUCKETS = 1 << 20
# A valid DNS label has at most 63 characters. Longer runs of letters are chunked to that size.
_NAME_PARTS = r"\p{L}{1,63}|[0-9]+"


class Rule(NamedTuple):
    """An `allow` or `block` rule for paths that start with `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The prior log-odds of blocking and a log-odds weight per hashed token (8 MiB in total)."""

    prior: float
    weights: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """Count occurrences (`uses`) of each lowercased `word` (a run of letters) across all texts."""
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)).alias("word")
    )
    cased_counts = words.groupBy("word").count()
    return cased_counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("uses")
    )


def tokenize_urls(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parse each `url` into `host`, `path`, `host_words` and `path_words` columns.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to `?` or `#`. A null URL or one without `://` gets an empty host, path and word
    lists. `lexicon` has columns (`word`, `uses`) and may be any size. Each hostname is segmented
    once, however many URLs share it. All rows and columns are preserved, except that existing
    columns with the output names are overwritten.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    passthrough = pages.drop("host", "path", "host_words", "path_words")
    urls = passthrough.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    hosts = materialize(_segment_hosts(urls.select("host").distinct(), lexicon)).rows
    return urls.join(hosts, "host", "left").select(
        "row.*",
        "host",
        "path",
        F.coalesce("host_words", F.array()).alias("host_words"),
        F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), 0).alias("path_words"),
    )


def segment(name: str, freq: dict[str, int], total_count: int) -> list[str]:
    """Return the most probable word segmentation of `name`, preferring a longer last word on ties.

    An out-of-vocabulary word has the probability of a word seen once, divided by 10 per letter.
    """
    log_norm = math.log(total_count + 1)
    dp = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        costs = (
            (
                -math.log(freq[word])
                if (word := name[start:end]) in freq
                else len(word) * math.log(10)
            )
            for start in range(end)
        )
        dp.append(
            min(
                (dp[start][0] + log_norm + cost, start)
                for start, cost in enumerate(costs)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[dp[end][1] : end])
        end = dp[end][1]
    return words[::-1]


def has_seed_word(host: Column | str, seed_words: Sequence[str] = SEED_WORDS) -> Column:
    """Check whether any host token is a seed word, as a weak label when no blocklist exists."""
    return F.arrays_overlap(F.split(host, "[^a-z]+"), F.lit(list(seed_words)))


def fit_url_model(labelled_urls: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Fit multinomial naive Bayes on all tokenized URLs with a non-null boolean `blocked` label.

    Tokens not seen in training get zero weight. If only one class is present, the model always
    predicts that class. If there are no labelled URLs, it allows everything.
    """
    # Append a sentinel token to every URL, so that its counts give the class counts.
    tokens = F.explode(F.array_append(_token_buckets(), _TOKEN_BUCKETS)).alias("bucket")
    token_rows = labelled_urls.select("blocked", tokens).filter(
        F.col("blocked").isNotNull()
    )
    totals = token_rows.groupBy("bucket").agg(
        F.count_if(~F.col("blocked")), F.count_if("blocked")
    )
    buckets, *counts_by_class = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts = np.zeros((2, _TOKEN_BUCKETS + 1))
    counts[:, buckets] = counts_by_class
    (num_allowed, num_blocked), counts = counts[:, -1], counts[:, :-1]
    weights = np.zeros(_TOKEN_BUCKETS)
    if not (num_allowed and num_blocked):
        return UrlModel(math.inf if num_blocked else -math.inf, weights)
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    weights[seen] = log_likelihoods[1] - log_likelihoods[0]
    return UrlModel(math.log(num_blocked / num_allowed), weights)


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add the matching `rule` (or null), the `verdict` and the model's `block_probability`.

    Expects the output of `tokenize_urls`. The longest matching rule takes precedence, with ties
    going to the longer host and then to `block`. If no rule matches, a URL is blocked when its
    probability exceeds 0.5. All rows and columns are preserved, except that existing columns with
    the output names are overwritten.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    weights = urls.sparkSession.sparkContext.broadcast(model.weights)
    prior = model.prior

    @F.arrow_udf("double")
    def log_odds(buckets: pa.Array) -> pa.Array:
        scores = weights.value[buckets.flatten().to_numpy()]
        return pa.array(
            prior + np.bincount(buckets.value_parent_indices(), scores, len(buckets))
        )

    def match_rules(get_value) -> Column:
        sorted_rules = sorted(
            rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
        )
        host = F.concat(F.lit("."), "host")
        path = F.col("path")
        matches = (
            F.when(
                host.endswith(f".{rule.host}") & path.startswith(rule.path),
                get_value(rule),
            )
            for rule in reversed(sorted_rules)
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    scored = urls.withColumn(
        "block_probability", 1 / (1 + F.exp(-log_odds(_token_buckets())))
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.withColumns(
        {
            "rule": match_rules(lambda rule: rule.host + rule.path),
            "verdict": F.coalesce(
                match_rules(lambda rule: rule.verdict), model_verdict
            ),
        }
    )


def _token_buckets() -> Column:
    words = F.concat("host_words", "path_words")
    return F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(_TOKEN_BUCKETS))
    )


def _segment_hosts(hosts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each host into words, returning (`host`, `host_words`).

    A join on substrings limits each name's candidates to the lexicon words that occur in it.
    """
    vocab = (
        lexicon.filter("word IS NOT NULL AND uses > 0")
        .groupBy("word")
        .agg(F.sum("uses"))
    )
    vocab = materialize(vocab.toDF("word", "uses")).rows
    total_count = vocab.agg(F.sum("uses")).first()[0] or 0

    @F.arrow_udf("array<string>")
    def segment_names(names: pa.Array, matches: pa.Array) -> pa.Array:
        freqs = (
            {item["word"]: item["uses"] for item in row or ()}
            for row in matches.to_pylist()
        )
        words = (
            segment(name, freq, total_count)
            for name, freq in zip(names.to_pylist(), freqs)
        )
        return pa.array(words, pa.list_(pa.string()))

    exploded_parts = F.posexplode(F.regexp_extract_all("host", F.lit(_NAME_PARTS), 0))
    parts = materialize(
        hosts.select("host", exploded_parts.alias("place", "name"))
    ).rows
    substrings = F.expr(
        "flatten(transform(sequence(1, length(name)), start -> "
        "transform(sequence(1, length(name) - start + 1), size -> substring(name, start, size))))"
    )
    segmented = (
        parts.select("name")
        .filter(~F.col("name").rlike("^[0-9]"))
        .distinct()
        .select("name", F.explode(F.array_distinct(substrings)).alias("word"))
        .join(vocab, "word")
        .groupBy("name")
        .agg(F.collect_list(F.struct("word", "uses")).alias("found"))
        .select("name", segment_names("name", "found").alias("words"))
    )
    indexed_words = F.struct(
        "place", F.coalesce("words", F.array("name")).alias("words")
    )
    return (
        parts.join(materialize(segmented).rows, "name", "left")
        .groupBy("host")
        .agg(
            F.flatten(F.sort_array(F.collect_list(indexed_words))["words"]).alias(
                "host_words"
            )
        )
    )
