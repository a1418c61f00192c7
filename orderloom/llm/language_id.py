"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary classifier over hashed
n-grams. A text is assigned the language whose codeword has the lowest loss against the predicted
bits, with each bit weighted by its reliability for that language (Escalera, Pujol and Radeva,
"Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    SLICE_BYTES,
    annotate,
    flatten_bytes,
    map_batches,
    slices,
)
from orderloom.llm.columns import Workspace, column, text_or_empty
from orderloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 255
FEATURE_BITS = 17
NGRAM_BYTES = (2, 3, 4)
LETTER = r"\p{L}"

# Margins are averaged over a text's n-grams plus this many neutral ones, which lowers confidence
# for short texts.
PRIOR_NGRAMS = 30
# Target margin for a typical text in the language closest to a classifier's decision boundary.
TYPICAL_MARGIN = 4.0
SHARPNESS = 3.0
SMOOTHING = 1e-6

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "feature": pa.int32(), "count": pa.int64()}
)
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (language by bit), weights (feature by bit) and reliabilities (language by bit)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin of each bit classifier for each text."""
        features, offsets = _extract_features(texts)
        sums = np.zeros((len(texts), self.weights.shape[1]))
        for total, (start, stop) in zip(sums, pairwise(offsets.tolist())):
            for chunk_start in range(start, stop, 2**14):
                chunk_weights = self.weights.take(
                    features[chunk_start : min(chunk_start + 2**14, stop)], axis=0
                )
                total += np.einsum("ij->j", chunk_weights)
        return sums / (np.diff(offsets) + PRIOR_NGRAMS)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text language scores as a softmax over negated weighted logistic losses."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = np.einsum(
            "tb,lb->tl", np.logaddexp(0, -margins), bit_weights * (self.codewords > 0)
        )
        losses += np.einsum(
            "tb,lb->tl", np.logaddexp(0, margins), bit_weights * (self.codewords < 0)
        )
        odds = np.exp(SHARPNESS * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build +1/-1 codewords that differ pairwise in at least half their bits.

    Uses an exhaustive code for up to five languages and Hadamard rows otherwise.
    """
    if num_languages <= 5:
        rows = 1 << np.arange(num_languages)
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
    else:
        rows = np.arange(num_languages)
        splits = np.arange(1, 2 ** (num_languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & splits) % 2, 1, -1)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 5000,
) -> LanguageModel:
    """Fit a model on about `rows_per_language` labelled rows per language, sampled by text hash.

    Rows with no label, no letters or the label `und` are ignored, and duplicate texts count once.
    If no rows remain, the model has no languages. More than `MAX_LANGUAGES` distinct labels raise
    ValueError, which bounds the size of the model and of the counts collected to the driver.
    """
    labelled = docs.select(
        text_or_empty(text).alias("text"), column(label).cast("string").alias("lang")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    label_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    count_by_label = F.create_map(
        *(F.lit(value) for pair in label_counts for value in pair)
    )
    label_count = count_by_label.cast("map<string, bigint>")[F.col("lang")]
    is_sampled = F.pmod(F.xxhash64("text"), label_count) < rows_per_language
    sample = materialize(
        labelled.filter(is_sampled & F.col("text").rlike(LETTER)).distinct(), "sample"
    )

    partial_counts = map_batches(sample, _count_ngrams, _COUNTS_SCHEMA)
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    codewords = build_codewords(len(languages))
    weights = _fit_bit_classifiers(counts, codewords)
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    return (
        replace(model, reliability=_estimate_reliability(model, sample))
        if codewords.size
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_lead: float = 0.3
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    A text is ambiguous if its top two scores differ by less than `min_lead`, as with very short
    texts, evenly mixed languages or unknown scripts. Ties go to the first language by name.
    Null texts and texts without letters are labelled `und`, scored 0 and flagged as ambiguous, as
    is every text if the model has no languages.

    Each row is scored independently on its full text, so there is no shuffle, duplicate rows get
    the same result and empty input gives empty output. Other columns pass through, including
    nulls, unless they share an output column's name.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple:
        scores = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            scores[:, :-2] = model.decode(model.margins(texts))
        scores *= pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )[:, None]
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        label_indices = np.where(best > 0, scores.argmax(axis=1), -1)
        return (
            labels[label_indices],
            best,
            (best == 0) | (best - second_best < min_lead),
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return annotate(docs, [text_or_empty(text)], schema, predict, slice_bytes=2**18)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose language is unambiguous and in `languages`, if given."""
    workspace = Workspace(docs, text=column(text))
    unambiguous = identify_languages(workspace.rows, model).filter("NOT ambiguous")
    is_allowed = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(list(languages))
    )
    return workspace.finish(unambiguous.filter(is_allowed))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lowercased words in all texts, with per-text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    data = _LETTERS_ONLY.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(keep_indices, offsets)
    num_bytes = len(keep_indices)

    padded = np.full(num_bytes + 4, _SPACE, np.uint8)
    padded[:num_bytes] = data.take(keep_indices)
    windows = np.ndarray(num_bytes, "<u4", padded, strides=1).copy()
    # A text's last windows extend past the next text's leading space; mask those bytes with spaces.
    for remaining, byte_mask in ((1, 0x0000FFFF), (2, 0x00FFFFFF)):
        tail_indices = offsets[1:][np.diff(offsets) >= remaining] - remaining
        windows[tail_indices] = (
            windows[tail_indices] & byte_mask | 0x20202020 & ~byte_mask
        )
    features = np.empty((num_bytes, len(NGRAM_BYTES)), np.uint32)
    for index, length in enumerate(NGRAM_BYTES):
        ngrams = windows & np.uint32(256**length - 1)
        features[:, index] = ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
    return features.ravel(), offsets * len(NGRAM_BYTES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start, stop in slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                feature_counts = np.bincount(
                    _extract_features(texts[start:stop])[0], minlength=2**FEATURE_BITS
                )
                counts[lang] = counts.get(lang, 0) + feature_counts
    for lang, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": [lang] * len(feature_ids),
                "feature": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights per bit, centering the boundary between the two closest languages."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    is_observed = counts.any(axis=0)
    weights = np.zeros((counts.shape[1], codewords.shape[1]), np.float32)
    for bit, is_set in enumerate(codewords.T > 0):
        positive_probs, negative_probs = (
            frequencies[mask].mean(axis=0) + SMOOTHING for mask in (is_set, ~is_set)
        )
        log_ratios = np.log(positive_probs / negative_probs)
        expected_scores = frequencies @ log_ratios
        min_positive = expected_scores[is_set].min()
        max_negative = expected_scores[~is_set].max()
        scale = 2 * TYPICAL_MARGIN / max(min_positive - max_negative, 0.05)
        weights[:, bit] = (
            is_observed * scale * (log_ratios - (min_positive + max_negative) / 2)
        )
    return weights


def _estimate_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, with add-one smoothing."""
    predictions = annotate(
        sample,
        [F.col("text")],
        "margins array<double>",
        lambda texts: [list(model.margins(texts))],
    )
    bit_margins = predictions.select(
        "lang", F.posexplode("margins").alias("bit", "margin")
    )
    rates = bit_margins.groupBy("lang", "bit").agg(
        F.expr("(count_if(margin > 0) + 1) / (count(*) + 2)")
    )
    positive_rates = np.zeros(model.codewords.shape)
    for lang, bit, rate in rates.collect():
        positive_rates[model.languages.index(lang), bit] = rate
    return np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
