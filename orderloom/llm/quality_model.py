"""Document quality scoring using ordinal regression on hashed text features."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderloom.llm.batches import annotate, as_bytes
from orderloom.llm.columns import column, text_or_empty
from orderloom.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities

WORD_FEATURES = 2**18
FORM_FEATURES = 2**14
# Words with the same prefix share a stem feature, which helps generalize to rare word forms.
STEM_BYTES = 5
PRIOR_SCALE = 10.0

_NO_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SHAPES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * 26 + b"A" * 26 + b"0" * 10,
)
_NOT_ASCII = bytes(range(128, 256))


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model: ascending grades, the thresholds between them and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    max_rows: int = 10_000,
    iterations: int = 100,
) -> QualityModel:
    """Fit a quality model on at most `max_rows` ratings, sampled by key hash.

    `ratings` contains `key` and a numeric `grade`, which is treated as ordinal. Ratings with a null
    key or grade, or no matching document, are ignored. Ratings are deduplicated, and a document
    with multiple grades yields one example per grade. If a key has multiple texts, the one with the
    smallest hash is used. A single distinct grade gives a constant model, and no ratings give a
    model without grades. Only the hashed features of one text per sampled rating reach the driver.
    """
    ratings_df = ratings.select(
        column(key).alias("id"), column(grade).cast("double").alias("grade")
    )
    sampled_df = (
        ratings_df.dropna()
        .distinct()
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(max_rows)
    )
    texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    canonical_text = F.min_by("text", F.xxhash64("text")).alias("text")
    examples = annotate(
        texts.join(F.broadcast(sampled_df), "id")
        .groupBy("id", "grade")
        .agg(canonical_text),
        [F.col("text")],
        "features array<int>, values array<float>",
        _extract_feature_lists,
    )
    examples = examples.select(
        "grade", "features", "values", F.xxhash64("text").alias("order")
    )
    table = examples.toArrow().sort_by([("order", "ascending"), ("grade", "ascending")])

    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(WORD_FEATURES + FORM_FEATURES)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        pc.list_value_length(table["features"]).to_numpy(), features, values
    )
    prior_scales = PRIOR_SCALE * _feature_relevance(rows, labels, len(weights))
    weights, thresholds = fit_cumulative_link(rows, labels, prior_scales, iterations)
    return QualityModel(grades, thresholds, weights)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of a grade of at least `min_grade`) and `kept`.

    A row is kept if that probability is at least `min_probability`. Null text is scored as empty
    text. A model without grades gives null predictions and keeps every row.

    Rows are processed independently and without truncation, so there is no shuffle, duplicate rows
    get identical results and empty input gives empty output. Other columns are preserved, nulls
    included, unless they share an output column's name.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        if not len(model.grades):
            return [None] * len(texts), [None] * len(texts), [True] * len(texts)
        tail_probs = tail_probabilities(
            _extract_features(texts).dot(model.weights), model.thresholds
        )
        expected_grades = (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1)
        min_grade_probs = tail_probs[:, model.grades >= min_grade].max(
            axis=1, initial=0
        )
        return expected_grades, min_grade_probs, min_grade_probs >= min_probability

    schema = "expected_grade double, tail_probability double, kept boolean"
    return annotate(docs, [text_or_empty(text)], schema, predict_batch)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract sqrt-scaled word, stem and shape frequencies, plus length and diversity buckets."""
    sizes, features, values = [], [], []
    for text in as_bytes(texts):
        words = text.lower().translate(_NO_PUNCTUATION).split()
        word_counts = Counter(words)
        form_counts = Counter(text.translate(_SHAPES, _NOT_ASCII).split())
        num_tokens = max(len(words), form_counts.total(), 1)
        form_counts[b"length %d" % math.log2(num_tokens)] = num_tokens / 16
        form_counts[b"variety %d" % (10 * len(word_counts) / num_tokens)] = (
            num_tokens / 16
        )
        word_counts.update(
            [word[:STEM_BYTES] + b"-" for word in words if len(word) > STEM_BYTES]
        )
        feature_groups = (word_counts, 0, WORD_FEATURES), (
            form_counts,
            WORD_FEATURES,
            FORM_FEATURES,
        )
        for counts, offset, num_features in feature_groups:
            hashes = np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts))
            features.append(offset + hashes % num_features)
            values.append(
                np.fromiter(counts.values(), np.float32, len(counts)) / num_tokens
            )
        sizes.append(len(word_counts) + len(form_counts))
    return SparseRows(
        np.array(sizes),
        np.concatenate(features).astype(np.int32),
        np.sqrt(np.concatenate(values)),
    )


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    rows = _extract_features(texts)
    offsets = np.cumsum([0, *rows.sizes], dtype=np.int32)
    return [
        pa.ListArray.from_arrays(offsets, flat_array)
        for flat_array in (rows.features, rows.values)
    ]


def _feature_relevance(
    rows: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Score features by their strongest one-vs-rest log frequency ratio, less two standard errors.

    Used as a prior scale, this lets a few discriminative words outweigh thousands of noisy ones.
    """
    entry_labels = np.repeat(labels.astype(np.int16), rows.sizes)
    total_counts = np.bincount(rows.features, minlength=num_features)
    relevance = np.full(num_features, 0.1)
    for label, class_prior in enumerate(np.bincount(labels) / len(labels)):
        class_counts = np.bincount(
            rows.features[entry_labels == label], minlength=num_features
        )
        pos_counts = class_counts + class_prior
        neg_counts = total_counts - class_counts + 1 - class_prior
        log_ratio = np.log(pos_counts / class_prior) - np.log(
            neg_counts / (1 - class_prior)
        )
        relevance = np.maximum(
            relevance, np.abs(log_ratio) - 2 * np.sqrt(1 / pos_counts + 1 / neg_counts)
        )
    return relevance
