"""Transducers that deobfuscate text and map output offsets back to the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
HOMOGLYPH_MAP = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТУХ", "aeijopcsyxABEIJKMHOPCSTYX", strict=True)),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    "\N{IDEOGRAPHIC FULL STOP}": ".",
    "\N{MINUS SIGN}": "-",
}
# Replacements for invisible format characters, dashes and spaces, keyed by Unicode category.
CATEGORY_REPLACEMENTS = {"Cf": "", "Pd": "-", "Zs": " "}
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Top-level domains that identify "x at y dot z" as an email address rather than prose.
DOMAIN_ENDINGS = (
    "biz ca ch co com de edu es eu fr gov info io jp net nl org ru uk".split()
)


class Edit(NamedTuple):
    """Maps output span `[start, end)` to input span `[source_start, source_end)`."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output. Text between edits is copied unchanged, so only its offsets shift."""

    text: str
    edits: list[Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its input span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        if index := bisect_right(self.edits, offset, key=lambda edit: edit.start):
            edit = self.edits[index - 1]
            if offset < edit.end:
                return edit.source_start, edit.source_end
            offset += edit.source_end - edit.end
        return offset, offset + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `output(match)`."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> RewriteResult:
        parts, edits, input_pos, output_pos = [], [], 0, 0
        for match in self.pattern.finditer(text):
            if (replacement := self.output(match)) != match[0]:
                parts += text[input_pos : match.start()], replacement
                start = output_pos + match.start() - input_pos
                input_pos = match.end()
                output_pos = start + len(replacement)
                edits.append(Edit(start, output_pos, *match.span()))
        return RewriteResult("".join(parts) + text[input_pos:], edits)


def _normalize_character(match: re.Match) -> str:
    char = match[0]
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    if (category := unicodedata.category(char)) in CATEGORY_REPLACEMENTS:
        return CATEGORY_REPLACEMENTS[category]
    normalized = unicodedata.normalize("NFKC", char)
    return normalized if normalized.isascii() else HOMOGLYPH_MAP.get(normalized, char)


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}"


_DIGIT = rf"(?a:{'|'.join(DIGIT_WORDS)})\b"
_DOT = rf"(?:{_bracketed_pattern(r'dot|\.')}| dot |_dot_|-dot-)"
_LABEL = r"[a-z0-9-]{1,63}?"
_SPELT_DOMAIN = (
    rf"(?:{_LABEL}(?:\.|{_DOT})){{0,8}}{_LABEL}{_DOT}(?:{'|'.join(DOMAIN_ENDINGS)})\b"
)
_AT = (
    rf"{_bracketed_pattern('at|@')}|(?: at |_at_|-at-)(?={_SPELT_DOMAIN})| @ (?=[a-z])"
)

HOMOGLYPHS = Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_character)
SPELT_DIGITS = Transducer(
    re.compile(rf"\b(?:({_DIGIT})(?:[ -](?={_DIGIT}))?|plus (?=[0-9]|{_DIGIT}))", re.I),
    lambda match: str(DIGIT_WORDS.index(match[1].lower())) if match[1] else "+",
)
SEPARATORS = Transducer(
    re.compile(rf"(?<=[a-z0-9])(?:({_AT})|{_DOT})(?=[a-z0-9])", re.I | re.A),
    lambda match: "@" if match[1] else ".",
)

# Each transducer consumes the previous one's output, which handles layered obfuscation.
DEOBFUSCATION = (HOMOGLYPHS, SPELT_DIGITS, SEPARATORS)
