"""Sampled SentencePiece encoding (subword regularization) and its lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    SLICE_BYTES,
    annotate,
    split_at_offsets,
    flatten_bytes,
    slices,
)
from orderloom.llm.columns import column
from orderloom.llm.lattice import Lattice
from orderloom.llm.vocabulary import Vocabulary


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of the text, and `lossless`, a round-trip check.

    A segmentation is sampled in proportion to its probability raised to `alpha`: 0 is uniform, and
    large values approach the most likely segmentation. Sampling depends only on `seed`, `key` and
    the text, so it is deterministic across retries and partitionings. Text is neither normalized
    nor truncated, pieces never cross word boundaries, and unknown characters use byte fallback.

    Null text gives null IDs and empty text an empty array; both are lossless. A null key is a valid
    seed input, and duplicate rows get identical IDs. Empty input gives empty output. There is no
    shuffle. Other columns are preserved unless they share an output column's name.
    """

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = _sample_segmentations(texts, seeds.to_numpy(), vocabulary, alpha)
        is_lossless = pc.equal(
            _ids_to_bytes(ids, vocabulary), texts.cast(pa.large_binary())
        )
        return ids, is_lossless.fill_null(True)

    inputs = [column(text).cast("string"), F.xxhash64(column(key), F.lit(seed))]
    return annotate(
        docs, inputs, "piece_ids array<int>, lossless boolean", encode_batch
    )


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids"
) -> DataFrame:
    """Add `decoded_text`, which exactly restores the original text for IDs from `encode_pieces`.

    A null array decodes to null and an empty array to an empty string. Control pieces emit no text.
    Null or out-of-vocabulary IDs and invalid UTF-8 bytes become U+FFFD. Rows are decoded
    independently. Other columns are preserved unless they share the output column's name.
    """

    def decode_batch(id_lists: pa.Array) -> list[list]:
        byte_strings = _ids_to_bytes(id_lists, vocabulary).to_pylist()
        return [
            [
                text if text is None else text.decode(errors="replace")
                for text in byte_strings
            ]
        ]

    return annotate(
        df, [column(ids).cast("array<bigint>")], "decoded_text string", decode_batch
    )


def _sample_segmentations(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> pa.Array:
    input_texts = texts.fill_null("")
    if vocabulary.leading_space:
        prefixed_texts = pc.binary_replace_slice(input_texts, 0, 0, " ")
        input_texts = pc.if_else(pc.equal(input_texts, ""), input_texts, prefixed_texts)
    data, offsets = flatten_bytes(input_texts)
    # A word consists of its leading spaces and everything up to the next space.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    seeds = (
        np.repeat(seeds - offsets[:-1], np.diff(np.searchsorted(word_offsets, offsets)))
        + word_offsets[:-1]
    )

    sampled_ids = np.empty(len(data), np.int32)
    for start, stop in slices(np.diff(word_offsets), SLICE_BYTES + SLICE_BYTES // 8):
        slice_offsets = word_offsets[start : stop + 1]
        words = split_at_offsets(data, slice_offsets).dictionary_encode()
        sampled_ids[slice_offsets[0] : slice_offsets[-1]] = Lattice(
            words.dictionary, vocabulary, alpha
        ).sample(
            words.indices.to_numpy(),
            slice_offsets - slice_offsets[0],
            seeds[start:stop],
        )
    piece_positions = np.flatnonzero(sampled_ids >= 0)
    list_offsets = np.searchsorted(piece_positions, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, sampled_ids.take(piece_positions), mask=texts.is_null()
    )


def _ids_to_bytes(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of piece IDs to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.spellings)), ids, vocabulary.unknown
    )
    data, offsets = flatten_bytes(vocabulary.spellings.take(ids))
    list_ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    texts = split_at_offsets(data, offsets.take(np.append(0, list_ends)))
    if vocabulary.leading_space:
        stripped_texts = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped_texts, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)
