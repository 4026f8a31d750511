"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.llm.components import connected_components
from spindlewatch.llm.frames import materialize, to_utf8_bytes
from spindlewatch.llm.trie_join import find_near_duplicate_edges

_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words hash to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(to_utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    task_size: int = 1 << 16,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest ID in the connected component. Fingerprints are deduplicated
    before the search, and a task processes at most `2 * task_size` of them at a time.

    Texts are never truncated, and those with no words form one group. Duplicate rows are preserved.
    A row with a null `doc_id` adds no edges: it joins the group containing its exact fingerprint,
    if there is one. Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint_col)
    ).rows
    with_ids = fingerprints.filter(F.col("doc_id").isNotNull())
    vertices = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    ).rows
    components = connected_components(
        find_near_duplicate_edges(vertices, max_distance, task_size)
    )
    groups = vertices.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    # Both sides are materialized, so Spark can split the skewed partition of a hot fingerprint.
    grouped = fingerprints.join(materialize(groups).rows, "fingerprint", "left")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, preserving all columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null
    `doc_id` are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    min_ids = groups.filter("doc_id = component_id").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped = (
        rows.join(min_ids, "doc_id", "left_semi")
        .withColumn("place", rank)
        .filter("place = 1")
    )
    return deduped.select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    shingle_bytes = map(b" ".join, shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()
