"""Test language identification on held-out texts in synthetic languages."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.language_id import (
    MAX_LANGUAGES,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import SYLLABLES, collect_by_doc_id, documents, generate_text
from tests.support import bag, create_dataframe, collect_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in [*SYLLABLES] * 20 + ["aa"] * 400
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("kalo", None),
        ("kalo", "und"),
    ]
    return fit_language_model(
        create_dataframe(spark, LABELLED_TEXT_SCHEMA, rows), rows_per_language=40
    )


def test_classifies_held_out_texts_regardless_of_case_and_symbols(spark, model):
    rng, labels = Random(2), [*SYLLABLES] * 30
    texts = [generate_text(rng, 15, lang) for lang in labels]
    texts[::2] = [text.upper().replace(" ", "!! 42 | ") for text in texts[::2]]
    predictions = identify_languages(documents(spark, texts), model)
    assert model.languages == tuple(SYLLABLES)
    assert collect_by_doc_id(
        predictions.filter("NOT ambiguous AND score <= 1"), "lang_pred"
    ) == dict(enumerate(labels))


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codewords_differ_in_over_half_their_bits_and_no_bit_is_constant(count):
    codewords = build_codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decoding_corrects_any_single_bit_error(model):
    for language_index, codeword in enumerate(model.codewords):
        flipped_margins = 4.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(flipped_margins).argmax(axis=1) == language_index).all()


def test_decoding_downweights_unreliable_bits(model):
    first_codeword, second_codeword = model.codewords[:2]
    flipped_bits = np.flatnonzero(first_codeword != second_codeword)[:3]
    margins = 4.0 * first_codeword[None, :]
    margins[0, flipped_bits] *= -1
    reduced_reliability = model.reliability.copy()
    reduced_reliability[0, flipped_bits] = 0.05
    assert model.decode(margins).argmax() == 1
    assert replace(model, reliability=reduced_reliability).decode(margins).argmax() == 0


def test_mixed_languages_unknown_scripts_and_texts_without_letters_are_ambiguous(
    spark, model
):
    rng = Random(3)
    mixed_text = (
        generate_text(rng, 400, "aa")[:1500]
        + " "
        + generate_text(rng, 400, "gg")[:1400]
    )
    ambiguous_texts = [mixed_text, "漢字仮名交じり文", None, "", "12 + 7 = …"]
    docs = documents(
        spark,
        [*ambiguous_texts, generate_text(rng, 30, "bb"), generate_text(rng, 30, "cc")],
    )
    flagged = identify_languages(docs, model).filter("ambiguous")
    assert bag(
        flagged.selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
    ) == Counter((doc_id, doc_id > 1, doc_id > 1) for doc_id in range(5))
    assert collect_by_doc_id(filter_by_language(docs, model), "text").keys() == {5, 6}
    assert collect_by_doc_id(
        filter_by_language(docs, model, ["cc"]), "text"
    ).keys() == {6}


def test_margins_use_full_text_and_are_independent_of_batching(model):
    rng = Random(4)
    texts = [
        generate_text(rng, 2000, "aa") + generate_text(rng, 60_000, "bb"),
        "k",
        "",
        "é ",
        "sch",
        "!",
    ]
    batch_margins = model.margins(pa.array(texts))
    assert model.decode(batch_margins)[0].argmax() == 1
    np.testing.assert_array_equal(
        batch_margins, [model.margins(pa.array([text]))[0] for text in texts]
    )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0, True)), ([("kalo", "aa")], ("aa", 1, False))],
)
def test_fit_supports_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(create_dataframe(spark, LABELLED_TEXT_SCHEMA, labelled))
    assert collect_rows(identify_languages(documents(spark, ["mi"]), model)) == [
        (0, "mi", *expected)
    ]


def test_fit_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'a' text", "id AS lang")
        )
