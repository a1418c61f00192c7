"""Test secret scanning against a regex-based reference implementation. All credentials are fake."""

import math
import re
from collections import Counter

import pytest

from orderloom.llm.secret_scan import CHARACTER_CLASSES, scan_secrets
from tests.llm.support import collect_by_doc_id, documents, generate_random_strings
from tests.support import get_final_plan

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FAKE_API_KEY = "q8Zr3LmX0vTb7KpW2yNc5HdJ9sGf"


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def brute_force_secret_scan(text: str) -> list[tuple]:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span(), None)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            starts = range(len(match[0]) - char_class.window + 1)
            max_entropy = max(
                (entropy(match[0][i : i + char_class.window]) for i in starts),
                default=0,
            )
            if round(max_entropy, 6) >= char_class.min_entropy:
                spans.append(
                    (
                        char_class.kind,
                        *match.span(),
                        pytest.approx(max_entropy, abs=1e-5),
                    )
                )
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(
        scan_secrets(documents(spark, texts), **options), "secrets"
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[n]] for n in range(len(texts))
    ]


def test_spans_and_entropies_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += [
        "MADEUP234KEYZQJ7XW",
        "0f3a9c",
        "deadbeef71",
        FAKE_API_KEY,
        FAKE_API_KEY[:9],
        "aaaaaaaa",
        ".",
        "-",
    ]
    texts = generate_random_strings(fragments, 400, 25) + [
        "token: secret: abcdefghijklmnop"
    ]
    expected = [brute_force_secret_scan(text) for text in texts]
    assert len({span[0] for spans in expected for span in spans}) == 6
    assert collect_secret_spans(spark, texts, allow_list=()) == expected


def test_detects_key_embedded_in_low_entropy_string(spark):
    padded = "A" * 300 + FAKE_API_KEY + "A" * 300
    assert entropy(padded) < 1
    ((kind, start, end, max_entropy),) = collect_secret_spans(spark, [f"é {padded}"])[0]
    assert (kind, start, end) == (
        "entropy_base64",
        2,
        2 + len(padded),
    ) and max_entropy > 4.5


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "lib/jackdaws/love_my-big/sphinx",
        FAKE_API_KEY + "EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))
    assert collect_secret_spans(
        spark, [*false_positives, f"token={FAKE_API_KEY}EXAMPLE"]
    ) == [[]] * 3 + [[("assign", 0, 41, None)]]
    assert collect_secret_spans(spark, [FAKE_API_KEY], allow_list=["^q8Zr"]) == [[]]


def test_scan_handles_null_empty_and_long_texts(spark):
    long_text = "é 0000000000000000" * 30_000
    null_spans, empty_spans, long_text_spans = collect_secret_spans(
        spark, [None, "", long_text]
    )
    assert null_spans == empty_spans == []
    assert long_text_spans == [
        ("hex", i + 2, i + 18, None) for i in range(0, len(long_text), 18)
    ]


def test_scan_uses_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("sha1(string(id)) AS text")
    plan = get_final_plan(scan_secrets(docs).filter("size(secrets) > 0"))
    assert not re.search("Python|Arrow|Exchange", plan)
