"""Extract the main text of web pages with a graphical model over their DOM trees."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import lengths_to_offsets, batch_slices
from spindlewatch.llm.dom import Node, parse
from spindlewatch.llm.frames import sanitize_utf8, materialize
from spindlewatch.llm.page_features import (
    PRIOR_COUPLINGS,
    PRIOR_WEIGHTS,
    Layout,
    edge_kind,
    node_features,
)
from spindlewatch.llm.tree_model import (
    Forest,
    Potentials,
    content_marginals,
    fit_potentials,
)
from spindlewatch.operators.cleaning import with_column_once

PRIOR = Potentials(
    np.array(list(PRIOR_WEIGHTS.values())),
    np.array([[[0, -cost], [-cost, 0]] for cost in PRIOR_COUPLINGS.values()]),
)

_FEATURE_BITS = {name: 1 << bit for bit, name in enumerate(PRIOR_WEIGHTS)}
_EDGE_KIND_IDS = {name: index for index, name in enumerate(PRIOR_COUPLINGS)}
_LANDMARK_TAGS = frozenset("article aside footer header main nav".split())
_BATCH_BYTES = 1 << 20


def extract_main_text(
    pages_df: DataFrame, model: Potentials = PRIOR, min_probability: float = 0.5
) -> DataFrame:
    """Add a `text` column with the content blocks of `html`, one per line in document order.

    Pages are processed in full regardless of length or depth, without a shuffle. Null or empty
    HTML, or a page with no content, yields an empty string. `min_probability` is inclusive. All
    rows and columns are preserved, including duplicates, but an existing `text` is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        trees = [parse(html) for html in html_batch.to_pylist()]
        forest = _build_forest([_encode_tree(nodes) for nodes in trees])
        is_content = iter(
            (content_marginals(forest, model) >= min_probability).tolist()
        )
        return [
            "\n".join(n.text for n in nodes if next(is_content) and n.text)
            for nodes in trees
        ]

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        results = (
            extract_batch(html_batch[s]) for s in batch_slices(html_batch, _BATCH_BYTES)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in results])

    return pages_df.withColumn("text", extract(sanitize_utf8("html")))


def fit_extractor(
    labelled_df: DataFrame,
    max_nodes: int = 100_000,
    prior: Potentials = PRIOR,
    prior_strength: float = 20.0,
) -> Potentials:
    """Train the extractor on `html` pages and their ground-truth `main_text` (one block per line).

    Text blocks are labelled from `main_text`; their ancestors are latent variables. Each page is
    augmented with a copy stripped of landmark tags and names, so the model also learns to handle
    non-semantic markup. Whole pages are sampled by hash, for about `max_nodes` nodes in total.
    Pages are deduplicated and unlabelled pages are skipped. Returns `prior` if none remain.
    """

    @F.arrow_udf("array<binary>")
    def encode(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        examples = map(
            _build_training_examples, html_batch.to_pylist(), main_texts.to_pylist()
        )
        return pa.array(examples, pa.list_(pa.binary()))

    valid_df = labelled_df.filter("html IS NOT NULL AND main_text IS NOT NULL")
    trees = materialize(
        valid_df.select(
            encode(sanitize_utf8("html"), sanitize_utf8("main_text")).alias("trees")
        )
    )
    node_bytes = 4 * np.dtype(np.int64).itemsize
    node_count = (
        F.aggregate("trees", F.lit(0), lambda acc, tree: acc + F.length(tree))
        / node_bytes
    )
    eligible_df = trees.rows.filter(node_count <= max_nodes).distinct()
    fraction = max_nodes / (eligible_df.agg(F.sum(node_count)).first()[0] or 1)
    train_df = eligible_df.filter(
        F.pmod(F.xxhash64("trees"), F.lit(1 << 53)) < fraction * (1 << 53)
    )
    sample = sorted(pc.list_flatten(train_df.toArrow()["trees"]).to_pylist())
    trees.remove()
    if not sample:
        return prior
    arrays = [np.frombuffer(tree, np.int64).reshape(4, -1) for tree in sample]
    labels = np.concatenate([array[3] for array in arrays])
    return fit_potentials(
        _build_forest([array[:3] for array in arrays]), labels, prior, prior_strength
    )


def label_by_markup(pages_df: DataFrame, max_pages: int = 500) -> DataFrame:
    """Generate weak labels for `fit_extractor` when no hand-labelled pages are available.

    Samples up to `max_pages` pages by a hash of `page_id`. A page with exactly one `<article>`
    outside its boilerplate (menus, sidebars, comments) is labelled with that article's text,
    excluding any nested boilerplate. All other pages get a null `main_text`.
    """

    @F.arrow_udf("string")
    def extract_articles(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_article_text(parse(html.as_py())) for html in batch), pa.string()
        )

    sample_ids_df = (
        pages_df.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    sample_df = pages_df.join(F.broadcast(sample_ids_df), "page_id", "left_semi")
    sample_df = sample_df.groupBy("page_id").agg(F.min("html").alias("html"))
    return with_column_once(
        sample_df, "main_text", extract_articles(sanitize_utf8("html"))
    )


def _extract_article_text(nodes: list[Node]) -> str | None:
    layout = Layout(nodes)
    candidates = [
        index for index, is_noise in enumerate(layout.in_noise) if not is_noise
    ]
    articles = [
        layout.subtree(index) for index in candidates if nodes[index].tag == "article"
    ]
    if len(articles) != 1:
        return None
    return "\n".join(
        nodes[i].text for i in candidates if i in articles[0] and nodes[i].text
    )


def _encode_tree(nodes: list[Node]) -> np.ndarray:
    """Encode the nodes as three rows: parent index, edge kind and feature bitmask."""
    masks = [sum(map(_FEATURE_BITS.get, names)) for names in node_features(nodes)]
    kinds = [_EDGE_KIND_IDS[edge_kind(node)] for node in nodes]
    return np.array([[node.parent for node in nodes], kinds, masks], np.int64)


def _build_training_examples(html: str, main_text: str) -> list[bytes]:
    """Encode a page with and without its semantic markup, adding labels as a fourth row."""
    nodes = parse(html)
    target_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    page_counts = Counter(node.text for node in nodes)
    # If only some copies of a duplicated block are content, their labels are ambiguous.
    labels = [
        (
            int(t in target_counts)
            if t and not 0 < target_counts[t] < page_counts[t]
            else -1
        )
        for t in (node.text for node in nodes)
    ]
    plain = [
        replace(n, tag="div" if n.tag in _LANDMARK_TAGS else n.tag, names="")
        for n in nodes
    ]
    return [
        np.vstack([_encode_tree(tree), labels]).tobytes() for tree in (nodes, plain)
    ]


def _build_forest(trees: list[np.ndarray]) -> Forest:
    sizes = [tree.shape[1] for tree in trees]
    parents, kinds, masks = np.hstack(trees)
    parents = np.where(
        parents < 0, -1, parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    )
    return Forest(
        parents, kinds, *np.nonzero(masks[:, None] >> np.arange(len(_FEATURE_BITS)) & 1)
    )
