"""Test subword sampling against exhaustive enumeration, and the encode/decode round trip."""

import math
import os
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from orderloom.llm.corpus import PIECE_MODEL, read_vocabulary
from orderloom.llm.pieces import decode_pieces, encode_pieces
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_random_strings,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "   ",
    "\n",
    "\r",
    "\t",
    "\0",
    "▁",
    "<s>",
    "<0x41>",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "e\u0301",
    "漢字",
    "😀",
    "\U0010ffff",
    "ﬁ",
    "\ufffd",
    "Привет",
    "12.5",
    "\u00a0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def enumerate_segmentations(processor, text: str) -> list[tuple]:
    if not text:
        return [()]
    splits = [
        (processor.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)
    ]
    return [
        (piece_id, *suffix_ids)
        for piece_id, suffix in splits
        if piece_id != processor.unk_id()
        for suffix_ids in enumerate_segmentations(processor, suffix)
    ]


def test_round_trip_is_lossless(spark, vocabulary, library):
    texts = generate_random_strings(EDGE_CASE_FRAGMENTS, 600, 12) + [
        None,
        "",
        " ",
        "a" * 20_000,
        "漢字" * 100_000,
    ]
    texts.append(generate_text(Random(1), 500_000))
    encoded_df = encode_pieces(documents(spark, texts), vocabulary)
    for row in decode_pieces(encoded_df, vocabulary).toArrow().to_pylist():
        assert row["decoded_text"] == row["text"] and row["lossless"]
        if row["text"]:
            assert library.decode(row["piece_ids"]) == row["text"]
        else:
            assert row["piece_ids"] == (None if row["text"] is None else [])


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_segmentations_match_exact_distribution(
    spark, vocabulary, library, alpha
):
    num_samples = 20_000
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁thé,▁▁ones")
    }
    docs = spark.range(num_samples).selectExpr("id AS doc_id", "'thé,  ones' AS text")
    observed = Counter(
        map(
            tuple,
            collect_by_doc_id(
                encode_pieces(docs, vocabulary, alpha), "piece_ids"
            ).values(),
        )
    )
    assert len(weights) > 100 and observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


def test_word_occurrences_are_sampled_independently(spark, vocabulary, library):
    ids = collect_by_doc_id(
        encode_pieces(documents(spark, ["a " * 4000]), vocabulary, alpha=0), "piece_ids"
    )[0]
    assert ids.count(library.piece_to_id("▁a")) == pytest.approx(2000, abs=150)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    rng = Random(2)
    shared_text = generate_text(rng, 200, "ee")
    rows = [(key, shared_text) for key in (1, 2, None)] + [
        (n, generate_text(rng, 50)) for n in range(3, 40)
    ]

    def sample_ids(docs, seed=0):
        return collect_by_doc_id(
            encode_pieces(docs, vocabulary, seed=seed), "piece_ids"
        )

    baseline = sample_ids(documents(spark, rows).coalesce(1))
    assert sample_ids(documents(spark, rows[::-1] + rows).repartition(7)) == baseline
    assert (
        baseline[1] != baseline[2]
        and sample_ids(documents(spark, rows), seed=1)[1] != baseline[1]
    )


def test_decoding_skips_control_ids_and_replaces_invalid_ids(
    spark, vocabulary, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    ids = f"array({library.bos_id()}, {word_id}, {lead_byte_id}, -1, 99999, NULL, {library.eos_id()})"
    decoded_df = decode_pieces(spark.sql(f"SELECT {ids} AS piece_ids"), vocabulary)
    assert decoded_df.first().decoded_text == "the" + "\ufffd" * 4
