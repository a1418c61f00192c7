"""PII detection for plain and obfuscated email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.batches import annotate
from orderloom.llm.columns import column
from orderloom.llm.transducers import DEOBFUSCATION, DIGIT_WORDS

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains a digit or an @, and only these characters and words normalize to one.
_PREFILTER_PATTERN = (
    r"[0-9@]|[^\x00-\x7f\xc0-\xff]|"
    rf"(?i:\b(?:{'|'.join(DIGIT_WORDS)})\b|[\[({{<] ?(?:at|dot|\.)|[ _-]dot[ _-])"
)

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `personal_data`, an array of `(kind, start, end, disguised)`, and `redacted_text`.

    Detection runs on the raw text, then again after the transducers normalize homoglyphs,
    spelled-out digits and at/dot obfuscation. Spans found only in the second pass are flagged as
    `disguised` and mapped back to the original text. Offsets are zero-based, end-exclusive code
    point indices into the original. Spans are sorted by kind in `KINDS` order, then by start. In
    `redacted_text`, each run of overlapping spans becomes one placeholder such as `[EMAIL]`.

    Rows are processed independently and without truncation, so there is no shuffle, duplicate rows
    get identical results and empty input gives empty output. Null and empty texts have no spans and
    are unchanged. Other columns are preserved, nulls included, unless they share an output's name.
    """
    schema = (
        "personal_data array<struct<kind string, start int, end int, disguised boolean>>, "
        "redacted_text string"
    )
    return annotate(docs, [column(text).cast("string")], schema, _scan)


def _scan(texts: pa.Array) -> tuple[list, pa.Array]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
        False
    )
    spans, redacted = [[]] * len(texts), []
    for index in pc.indices_nonzero(candidate_mask).to_pylist():
        text = texts[index].as_py()
        spans[index] = _find_all_spans(text)
        redacted.append(_redact(text, spans[index]))
    return spans, pc.replace_with_mask(
        texts, candidate_mask, pa.array(redacted, texts.type)
    )


def _find_all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    raw_spans = set(_find_identifiers(text))
    all_spans = [
        (*span, span not in raw_spans)
        for span in raw_spans.union(_find_deobfuscated_identifiers(text))
    ]
    return sorted(all_spans, key=lambda span: (KINDS.index(span[0]), span[1], span[2]))


def _find_deobfuscated_identifiers(text: str) -> Iterator[Span]:
    """Yield identifiers found in the normalized text, with offsets mapped back to the original."""
    steps = []
    for transducer in DEOBFUSCATION:
        if (step := transducer(text)).edits:
            steps.append(step)
            text = step.text
    for kind, start, end in _find_identifiers(text) if steps else ():
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        yield kind, start, end


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from the @, as a mailbox search is quadratic on long words."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if has_mailbox := start < domain.start():
            yield "email", start, domain.end()
        scan_start = domain.end() if has_mailbox else domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
