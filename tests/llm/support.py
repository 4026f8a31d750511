"""Test data builders and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.session import create_small_df

# Intermediate column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "row key id version spans start end place count data salt rank others found".split()
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = create_small_df(spark, [], schema).columns
    return create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(3)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashes(make_df(spark, "doc_id long, text string", rows))


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorstü", k=rng.randint(2, 9))) for _ in range(n_words)
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def reference_duplicate_spans(
    rows: list[tuple], length: int
) -> list[list[tuple[int, int]]]:
    def get_byte_windows(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_byte_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    return [
        positions_to_spans(
            pos
            for start, window in enumerate(get_byte_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for pos in range(start, start + length)
        )
        for doc_id, text in rows
    ]


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking fingerprints by Hamming distance."""
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            components[node := stack.pop()] = root
            neighbors = (
                i
                for i in fingerprints
                if (fingerprints[i] ^ fingerprints[node]).bit_count() <= max_distance
            )
            stack += [
                neighbor
                for neighbor in neighbors
                if neighbor not in components and neighbor not in stack
            ]
    return components


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(
    text: str | None, items: list[tuple], max_mismatches: int = 0
) -> tuple:
    """Return the word count, the spans matching benchmark 10-grams, and the matched item IDs."""
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        size = min(10, len(item_words))
        tolerance = min(max_mismatches, max(size - 3, 0) // 3)
        for item_ngram in (
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ):
            for start in range(len(words) - size + 1):
                doc_ngram = words[start : start + size]
                if (
                    doc_ngram == item_ngram
                    or tolerance
                    and sum(map(str.__ne__, doc_ngram, item_ngram)) <= tolerance
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return (
        len(words),
        positions_to_spans(matched_positions),
        sorted(matched_ids - {None}),
    )
