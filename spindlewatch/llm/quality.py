"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document. Ordered thresholds convert
the score to P(grade >= k) = sigmoid(score - threshold k) for each grade above 0.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import build_list_array, batch_slices
from spindlewatch.llm.fitting import minimize, sigmoid
from spindlewatch.llm.frames import materialize, to_utf8_bytes
from spindlewatch.llm.words import BATCH_BYTES, Words

# Style features distinguish bytes only by class; class 0 covers all remaining ASCII bytes.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"`",
    b"()[]{}<>",
    b"-_",
    b"/\\",
    b"|",
    b"@",
    b"#$%&*+=^~",
]
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if value in members
        ),
        0,
    )
    for value in range(256)
)
# Style features (256 byte-class bigrams and two repetition metrics) precede the word features.
_NUM_STYLE_FEATURES = 258
_WORD_BITS = 20
NUM_FEATURES = _NUM_STYLE_FEATURES + (1 << _WORD_BITS)
# Word prefixes act as language-agnostic stems, so inflected forms share features.
_STEM_BYTES = (4, 6, 8)
_FEATURE_LIST_SCHEMA = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: `NUM_FEATURES` weights (8 MiB in total) and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = 20_000,
    max_words: int = 1024,
    prior_scale: float = 50.0,
) -> QualityModel:
    """Fit the model to `ratings` of (`doc_id`, `grade`), with grades from 0 to `grades` - 1.

    Trains on at most `max_examples` rated documents, sampled by a hash of their id. Uses all style
    features, plus the `max_words` words or stems that best explain the style-only model's
    residuals. These limits bound the data collected to the driver. Each weight has a normal prior
    whose standard deviation approaches `prior_scale` as the feature's squared z-score grows, which
    shrinks the weights of spurious features.

    Ratings are ignored if the document is missing or has no words, or the grade is out of range.
    Duplicate ratings resolve to the lowest grade, and documents are deduplicated by id. If there
    are no usable ratings, the model predicts the top grade.
    """
    if grades < 2:
        raise ValueError("Need at least two grades")
    examples = materialize(
        _sample_training_examples(docs, ratings, grades, max_examples)
    )
    label_table = examples.rows.select("doc_id", "grade").toArrow().sort_by("doc_id")
    labels = label_table["grade"].to_numpy()
    if not len(labels):
        return QualityModel(np.zeros(NUM_FEATURES), np.full(grades - 1, -np.inf))

    selected = np.empty(0, int)
    scales = np.empty(0)
    residuals = labels
    is_style = F.col("feature") < _NUM_STYLE_FEATURES
    for feature_filter, limit in (
        (is_style, _NUM_STYLE_FEATURES),
        (~is_style, max_words),
    ):
        new_features, z_squared = _select_top_features(
            examples.rows, label_table, residuals, feature_filter, limit
        )
        # The largest squared z-score expected by chance is about 2 ln(NUM_FEATURES).
        scales = np.append(
            scales, prior_scale / (1 + (2 * np.log(NUM_FEATURES) / z_squared) ** 2)
        )
        selected = np.append(selected, new_features)
        rows, columns, values = _collect_features(examples.rows, selected)
        matrix = (rows, columns, values * scales[columns])
        coefficients, thresholds = fit_cumulative_link(
            matrix, len(selected), labels, grades
        )
        scores = np.bincount(
            rows, values * (coefficients * scales)[columns], len(labels)
        )
        residuals = labels - sigmoid(scores - thresholds[:, None]).sum(axis=0)
    examples.remove()
    weights = np.zeros(NUM_FEATURES)
    weights[selected] = coefficients * scales
    return QualityModel(weights, thresholds)


def fit_cumulative_link(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    num_features: int,
    labels: np.ndarray,
    grades: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and thresholds for a sparse (row, column, value) matrix.

    Weights have a standard normal prior. Thresholds are parameterized as the first threshold and
    the log gaps, which keeps them ordered; a weak prior keeps them finite if a grade is absent.
    """
    rows, columns, values = matrix
    precision = np.concatenate([np.ones(num_features), np.full(grades - 1, 0.01)])

    def to_increments(params: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :].clip(-20, 20)),
            ]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(rows, values * params[columns], len(labels))
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(to_increments(params)), [np.inf]]
        )
        lower_margin = scores - cutpoints[labels]
        upper_margin = cutpoints[labels + 1] - scores
        gap_factor = -np.expm1(-np.diff(cutpoints))[labels]
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower = sigmoid(-lower_margin) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper_margin)
        grad_cutpoints = np.bincount(labels, grad_lower, grades)[1:]
        grad_cutpoints += np.bincount(labels, grad_upper, grades)[:-1]
        grad_threshold_params = np.cumsum(grad_cutpoints[::-1])[::-1] * np.concatenate(
            [[1], to_increments(params)[1:]]
        )
        grad_weights = -np.bincount(
            columns, values * (grad_lower + grad_upper)[rows], num_features
        )
        gradient = (
            np.concatenate([grad_weights, grad_threshold_params]) + precision * params
        )
        return loss + precision @ params**2 / 2, gradient

    solution = minimize(objective, np.zeros(num_features + grades - 1), steps=300)
    return solution[:num_features], np.cumsum(to_increments(solution))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add the columns `expected_grade`, `tail_probability` and `keep`.

    `tail_probability` is P(grade >= `min_grade`), and `keep` is true if it is at least
    `min_probability`. Texts are scored without truncation or a shuffle. Null texts and texts with
    no words get grade 0. All rows, including duplicates, and all columns are preserved, except that
    existing columns with these three names are replaced.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.thresholds)
    )

    @F.arrow_udf("expected double, tail double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        tail_probs = np.hstack(
            [
                _tail_probabilities(texts[batch], local_model)
                for batch in batch_slices(texts, BATCH_BYTES)
            ]
        )
        columns = [tail_probs.sum(axis=0), tail_probs[min_grade - 1]]
        return pa.StructArray.from_arrays(columns, ["expected", "tail"])

    # Wrap the UDF in a generator so a downstream filter does not evaluate it a second time.
    predictions = F.inline_outer(F.array(predict(to_utf8_bytes("text"))))
    input_df = docs.drop("expected_grade", "tail_probability", "keep")
    return input_df.select(F.struct("*").alias("row"), predictions).select(
        "row.*",
        F.col("expected").alias("expected_grade"),
        F.col("tail").alias("tail_probability"),
        (F.col("tail") >= min_probability).alias("keep"),
    )


def filter_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `keep`, with only their original columns."""
    wrapped_df = docs.select("text", F.struct("*").alias("original"))
    graded_df = grade_documents(wrapped_df, model, min_grade, min_probability)
    return graded_df.filter("keep").select("original.*")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return dense style features per text, and sparse (text, feature, value) word and stem features.

    Style features are normalized by text length. Word values saturate quickly with term frequency
    and are not length-normalized, since a few toxic words matter even in a long text.
    """
    words = Words(texts)
    word_keys = _pack_text_bucket_keys(words.owners, words.hashes)
    stem_keys = (
        _pack_text_bucket_keys(words.owners[idx], hashes)
        for idx, hashes in map(words.stems, _STEM_BYTES)
    )
    keys, counts = _count_unique(np.concatenate([word_keys, *stem_keys]))
    text_indices = keys >> _WORD_BITS

    style = np.zeros((len(texts), _NUM_STYLE_FEATURES))
    for row, text in enumerate(texts.to_pylist()):
        classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
        style[row, :256] = np.bincount(classes[:-1] << 4 | classes[1:], minlength=256)
    adjacent_repeat_rows = words.owners[1:][np.diff(word_keys) == 0]
    style[:, 256] = np.bincount(adjacent_repeat_rows, minlength=len(texts))
    style[:, 257] = words.counts - np.bincount(
        _count_unique(word_keys)[0] >> _WORD_BITS, minlength=len(texts)
    )
    style[:, :256] /= np.maximum(style[:, :256].sum(axis=1, keepdims=True), 1)
    style[:, 256:] /= np.maximum(words.counts[:, None], 1)
    return (
        np.sqrt(style),
        text_indices,
        _NUM_STYLE_FEATURES + keys % (1 << _WORD_BITS),
        counts / (counts + 1),
    )


def _pack_text_bucket_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each text index and hash bucket into a single integer key."""
    return text_indices << _WORD_BITS | (hashes >> np.uint64(64 - _WORD_BITS)).astype(
        np.int64
    )


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _tail_probabilities(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Return P(grade >= k), with one row per grade k above 0 and one column per text."""
    style, text_indices, word_features, values = _extract_features(texts)
    scores = style @ model.weights[:_NUM_STYLE_FEATURES]
    scores += np.bincount(
        text_indices, model.weights[word_features] * values, len(texts)
    )
    has_words = np.bincount(text_indices, minlength=len(texts)) > 0
    return sigmoid(scores - model.thresholds[:, None]) * has_words


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    style, text_indices, word_features, values = _extract_features(texts)
    rows, columns = np.nonzero(style)
    order = np.argsort(np.concatenate([rows, text_indices]), kind="stable")
    return build_list_array(
        np.concatenate([rows, text_indices])[order],
        len(texts),
        feature=np.concatenate([columns, word_features]).astype(np.int32)[order],
        value=np.concatenate([style[rows, columns], values]).astype(np.float32)[order],
    )


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, grades: int, limit: int
) -> DataFrame:
    @F.arrow_udf(_FEATURE_LIST_SCHEMA)
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_feature_lists(texts[batch])
                for batch in batch_slices(texts, BATCH_BYTES)
            ]
        )

    sampled_ratings = (
        ratings.filter(F.col("grade").between(0, grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .filter(F.col("text").rlike(r"[0-9A-Za-z\P{ASCII}]"))
        .join(F.broadcast(sampled_ratings), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "grade", featurize(to_utf8_bytes("text")).alias("features"))
    )


def _select_top_features(
    examples: DataFrame,
    label_table: pa.Table,
    targets: np.ndarray,
    feature_filter: Column,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most correlated with `targets`, and their squared z-scores.

    `targets` has one value per row of `label_table`.
    """
    centered = label_table.select(["doc_id"]).append_column(
        "target", [targets - targets.mean()]
    )
    value = F.col("value").cast("double")
    sum_sq_deviations = F.sum(value * value) - F.sum(value) ** 2 / len(targets)
    z_squared = F.try_divide(
        F.sum(value * F.col("target")) ** 2, sum_sq_deviations * float(targets.var())
    )
    top_features = (
        examples.join(
            F.broadcast(examples.sparkSession.createDataFrame(centered)), "doc_id"
        )
        .select("target", F.inline("features"))
        .filter(feature_filter)
        .groupBy("feature")
        .agg(F.round(z_squared, 6).alias("evidence"))
        .filter("evidence > 0")
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    selected, z_squared = top_features.toArrow().sort_by("feature").columns
    return selected.to_numpy(), z_squared.to_numpy()


def _collect_features(
    examples: DataFrame, selected: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect a sparse matrix with rows ordered by `doc_id` and columns by ascending feature id."""
    filtered = F.filter(
        "features", lambda entry: entry["feature"].isin(selected.tolist())
    )
    feature_table = (
        examples.select("doc_id", filtered.alias("own")).toArrow().sort_by("doc_id")
    )
    feature_lists = feature_table["own"].combine_chunks()
    features, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    return (
        feature_lists.value_parent_indices().to_numpy(),
        np.searchsorted(selected, features),
        values,
    )
