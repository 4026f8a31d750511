"""Tests for URL parsing, rules, segmentation (vs. brute force), and naive Bayes on unseen hosts."""

import math
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.urls import (
    Rule,
    fit_url_model,
    classify_urls,
    segment,
    tokenize_urls,
    count_words,
)
from tests.llm.support import make_corpus, make_df, with_clashes

# All hosts in these tests are fictional.
GOOD = "garden river music school".split()
BAD = "casino poker bonus pills".split()
NEUTRAL_WORDS = "best my city daily top".split()


def run_tokenize_urls(spark, urls):
    lexicon = count_words(
        make_corpus(
            spark, [(1, " ".join(GOOD + BAD + NEUTRAL_WORDS).title()), (2, None)]
        )
    )
    return tokenize_urls(with_clashes(make_df(spark, "url string", zip(urls))), lexicon)


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_viterbi_finds_most_probable_segmentation(text, word_counts):
    total = sum(word_counts.values())

    def probability(words):
        return math.prod(
            word_counts.get(word, 10.0 ** -len(word)) / (total + 1) for word in words
        )

    def split(cuts):
        boundaries = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(text)]
        return [text[start:end] for start, end in pairwise(boundaries)]

    max_probability = max(
        probability(split(cuts)) for cuts in product([0, 1], repeat=len(text) - 1)
    )
    actual = segment(text, word_counts, total)
    assert "".join(actual) == text and math.isclose(
        probability(actual), max_probability
    )


def test_url_model_generalizes_to_unseen_hosts(spark):
    train_urls = [
        f"http://{a}-{b}.example/{b}" for a, b in product(NEUTRAL_WORDS, GOOD + BAD)
    ]
    test_labels = {
        f"http://{b}{a}24.example/": b in BAD
        for a, b in product(NEUTRAL_WORDS, GOOD + BAD)
    }
    test_labels |= {
        "http://my.example/Poker/bonus": True,
        "http://my.example/river?poker": False,
    }
    urls = run_tokenize_urls(spark, [*train_urls, *test_labels])
    blocked = F.when(F.col("url").isin(train_urls), F.col("host").rlike("|".join(BAD)))
    model = fit_url_model(urls.withColumn("blocked", blocked), smoothing=1)
    predictions = {row.url: row for row in classify_urls(urls, model).collect()}
    assert {
        url: predictions[url].verdict == "block" for url in test_labels
    } == test_labels
    # "casino" occurs ten times in blocked URLs and never in allowed ones; other tokens are neutral.
    example = predictions["http://casinocity24.example/"]
    assert example.host_words == ["casino", "city", "24", "example"]
    assert example.block_probability == pytest.approx(11 / 12)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_host = "river" * 4000 + ".net"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://A.Example.NET/En/?q": ("a.example.net", "/En/", "net/", "block"),
        "x://example.net/en/1#a/b": (
            "example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=a://b/": ("example.net", "", None, "allow"),
        "://Ü.planet/\n": ("Ü.planet", "/\n", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://tie/": ("tie", "/", "tie/", "block"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    urls = run_tokenize_urls(spark, [*expected, None])
    untrained_model = fit_url_model(
        urls.withColumn("blocked", F.lit(None).cast("boolean"))
    )
    rules = [*queries.URL_RULES, Rule("block", "tie", "/"), Rule("allow", "tie", "/")]
    rows = classify_urls(urls, untrained_model, rules).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == len(expected) + 1 and {row.row for row in rows} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    urls = run_tokenize_urls(spark, [])
    assert classify_urls(
        urls, fit_url_model(urls.withColumn("blocked", F.lit(True)))
    ).isEmpty()


def test_url_verdicts_blocks_suspicious_hosts_without_matching_rule(spark, medium_data):
    rows = queries.url_verdicts(spark, medium_data).filter("rule IS NULL").collect()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in rows)
