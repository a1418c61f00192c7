"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.personal_data import find_personal_data
from orderloom.llm.transducers import Transducer
from tests.llm.support import collect_by_doc_id, documents, generate_random_strings

CARD_NUMBER = "4111 1111 1111 1111"

OBFUSCATED_PII_CASES = [
    ("email", "ana [at] mail [dot] example"),
    ("email", "ana(AT)mail.example"),
    ("email", "ana dot roy at example dot com"),
    ("email", "ana_at_example_dot_org"),
    ("email", "ａｎａ＠ｍａｉｌ．ｅｘａｍｐｌｅ"),
    ("email", "аnа@mаil.ехаmрlе"),
    ("email", "ﬁona\u200b@\u200bmail.example"),
    ("email", "ana [аt] mail {dоt} example"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four " + "one " * 14 + "ONE"),
    ("card", "𝟜111–1111\u00a01111 111１"),
    ("phone", "plus one five five five 010 nine-nine zero zero"),
    ("phone", "＋1 (555) оne two three 4567"),
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def brute_force_pii_scan(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[n]] for n in range(len(texts))
    ]


def test_plain_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25.",
        "0007.",
        "256",
        "😀",
    ]
    texts = generate_random_strings(
        [*fragments, CARD_NUMBER, "5550100", "one", " dot "], 4000, 20
    )
    expected = [brute_force_pii_scan(text) for text in texts]
    assert len({span[0] for spans in expected for span in spans}) == 4
    plain_spans = [
        [span[:3] for span in spans if not span[3]]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert plain_spans == expected


def test_obfuscated_spans_have_exact_source_offsets(spark):
    prefix = "Ｎo\u00ad two ﬂaws 😀: "
    actual = collect_pii_spans(
        spark,
        [f"{prefix}{obfuscated}, thanks" for _, obfuscated in OBFUSCATED_PII_CASES],
    )
    for (kind, obfuscated), spans in zip(OBFUSCATED_PII_CASES, actual):
        assert (kind, len(prefix), len(prefix + obfuscated), True) in spans, obfuscated


def test_does_not_flag_prose_that_resembles_pii(spark):
    texts = [
        "Look at the dot on the map",
        "Find us at example.com",
        "One or two, plus three more",
    ]
    assert collect_pii_spans(spark, [*texts, "mail at ana.roy@mail.example"]) == [
        []
    ] * 3 + [[("email", 8, 28, False)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"é ana dot roy@mail.example; {CARD_NUMBER}.", "nothing here", "", None]
    redacted = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "redacted_text"
    )
    assert redacted == dict(enumerate(["é [EMAIL]; [CARD].", *texts[1:]]))


@pytest.mark.parametrize("filler", ["a", "7", "@", " ", "a-at-", "1."])
def test_scans_long_repetitive_texts_in_full(spark, filler):
    prefix = filler * (300_000 // len(filler)) + "; " + "0" * 5000 + ".999.1.1; "
    (spans,) = collect_pii_spans(spark, [prefix + "ana@mail.example"])
    assert spans[0] == ("email", len(prefix), len(prefix) + 16, False)


@given(st.text("abxyz", max_size=12))
def test_transducer_maps_each_output_character_to_source_span(text):
    rules = {"x": "", "y": "123", "zz": "4"}
    rewritten = Transducer(re.compile("x|y|zz"), lambda match: rules[match[0]])(text)
    expected = [
        (char, match.span())
        for match in re.finditer("zz|.", text)
        for char in rules.get(match[0], match[0])
    ]
    actual = [
        (char, rewritten.source_span(i, i + 1)) for i, char in enumerate(rewritten.text)
    ]
    assert actual == expected
