"""Credential detection by regex pattern and entropy, using only Spark SQL expressions."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import Workspace, expand_struct, let, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match counts if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Random text has about 3.4, 3.9 and 4.2 bits per character in windows of these widths.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: plain numbers, UUIDs, names and paths made of words,
# uppercase words, alphabet or digit sequences, and placeholders.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[_/+-][0-9]*+)++$",
    r"^[A-Z_/+-]+$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme|xxxxxx",
)


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end, entropy)` sorted by start, then detector order.

    Offsets are zero-based code point positions with an exclusive end. Each pattern in `shapes`
    yields leftmost, non-overlapping matches with null entropy. For each of `classes`, every maximal
    run of its alphabet is a candidate. The whole candidate is reported with its peak entropy if
    any window reaches the threshold and it matches no `allow_list` pattern. The allow list never
    suppresses matches from `shapes`.

    Each row is scanned independently and in full, so there is no shuffle, duplicate rows get
    identical results and empty input gives empty output. Null and empty texts get an empty array.
    Other columns pass through, including nulls; an existing `secrets` column is replaced.
    """
    workspace = Workspace(docs, text=text_or_empty(text))
    span_arrays = [
        _find_pattern_spans(F.col("text"), pattern, rank)
        for rank, pattern in enumerate(shapes)
    ] + [
        _find_high_entropy_spans(F.col("text"), char_class, allow_list, rank)
        for rank, char_class in enumerate(classes, start=len(shapes))
    ]
    kinds = F.lit([detector.kind for detector in (*shapes, *classes)])
    secrets = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "entropy")),
        ),
    )
    scanned_df = workspace.rows.select(
        "*", expand_struct(F.struct(secrets.alias("secrets")))
    )
    return workspace.finish(scanned_df, "secrets")


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy of `candidate`, in bits per character.

    A window of width w with counts c has entropy log2(w) - sum(c log2 c) / w. Each step updates
    two counts and adjusts the sum with two table lookups, so no window is recounted from scratch.
    """
    width = char_class.window
    entropy_terms = [0.0] + [count * math.log2(count) for count in range(1, width + 1)]
    term_deltas = F.lit(
        [after - before for before, after in zip(entropy_terms, entropy_terms[1:])]
    )

    def build_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("least")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts, is_full = state["counts"], i >= width
            incoming = symbols[i]
            outgoing = F.when(is_full, symbols[i - width]).otherwise(-1)
            delta = term_deltas[counts[incoming]] - F.when(
                is_full, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            return build_state(
                let(
                    _increment_at(counts, incoming, 1),
                    lambda updated: F.when(
                        is_full, _increment_at(updated, outgoing, -1)
                    ).otherwise(updated),
                ),
                state["mass"] + F.when(incoming == outgoing, 0.0).otherwise(delta),
                F.least(state["least"], F.when(is_full, state["mass"])),
            )

        zeros = F.array_repeat(F.lit(0), len(char_class.alphabet))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            build_state(zeros, F.lit(0.0), F.lit(entropy_terms[width])),
            slide_window,
            lambda state: math.log2(width)
            - F.least(state["least"], state["mass"]) / width,
        )

    alphabet = F.lit(char_class.alphabet)
    return let(
        F.transform(F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1),
        scan_windows,
    )


def _increment_at(counts: Column, index: Column, delta: int) -> Column:
    before = F.slice(counts, 1, index)
    after = F.slice(counts, index + 2, F.size(counts))
    return F.concat(before, F.array(counts[index] + delta), after)


def _find_pattern_spans(text: Column, detector: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = F.regexp_extract(match["value"], detector.pattern, detector.group)
        return (
            F.length(captured if detector.group else match["value"])
            >= detector.min_length
        )

    matches = F.filter(_find_matches(text, detector.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _span_struct(match, rank, F.lit(None).cast("double"))
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    scored_spans = F.transform(
        candidates,
        lambda match: _span_struct(
            match, rank, F.round(peak_entropy(match["value"], char_class), 6)
        ),
    )
    return F.filter(
        scored_spans, lambda span: span["entropy"] >= char_class.min_entropy
    )


def _span_struct(match: Column, rank: int, entropy: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        entropy.alias("entropy"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return `(value, end)` per match, where `end` is the cumulative length of matches and gaps."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = let(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _prefix_sums,
        )
        pairs = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, pairs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_end_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride; appending item by item would be quadratic."""
    count = F.size(numbers)

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        shifted = F.slice(F.concat(F.array_repeat(F.lit(0), stride), sums), 1, count)
        return F.zip_with(sums, shifted, lambda x, y: x + y)

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(count - 1)) - 1), numbers, add_shifted
    )
