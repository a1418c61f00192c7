"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each span of `min_run` lines is fingerprinted by the minimum hash of its `gram`-line shingles.
Identical spans select the same hash, so every repeated run shares a fingerprint with its first
occurrence. A span with fewer lines but many words must contain a long line, whose hash is used as
its fingerprint. Only positions with a duplicate fingerprint are expanded into spans and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import WHITESPACE, Workspace, column, expand_struct, let
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, tracked_scratch


def drop_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram: int = 2,
    passage_words: int | None = 50,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove runs of `min_run` or more lines that occur earlier in the same or another document.

    Shorter runs also qualify if they contain more than `passage_words` words, unless it is None.
    Rewrites `text` and adds `n_lines` (original count) and `removed_lines` (zero-based numbers).
    Occurrences are ordered by `key`, then line number. Lines are split on line feeds, trimmed and
    compared by 64-bit hash. Blank lines neither count towards a run nor break it, and are removed
    only if they fall inside one. Texts are searched in full regardless of length.

    Null and empty texts have no lines and are unchanged; a fully duplicated text becomes empty.
    Null keys sort last, and different texts with the same key are ordered by hash. Rows with the
    same key and text count as one document, and each gets an output row. Empty input gives empty
    output. Other columns pass through unless they share an output column's name.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    if passage_words is not None and passage_words < 0:
        raise ValueError("passage_words must not be negative")
    text_col = column(text).cast("string")
    doc_key = F.struct(
        column(key).isNull().alias("last"),
        column(key).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )
    workspace = Workspace(docs, doc=doc_key, text=text_col)

    def select_fingerprints(lines: Column) -> Column:
        winnowed = _winnow(lines, min_run, gram)
        if passage_words is None:
            return winnowed
        return F.concat(
            winnowed, _long_line_positions(lines, min_run - 1, passage_words)
        )

    fingerprints = let(
        _non_blank_lines(F.col("text"), passage_words or 0), select_fingerprints
    )
    with tracked_scratch() as discard_positions:
        positions = materialize(
            workspace.rows.select("doc", F.inline(fingerprints)), "fingerprints"
        )
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    spans = _expand_positions(
        lookup(positions, duplicate_fingerprints, ["fingerprint"], "semi")
    )
    spans = materialize(spans, "stretches")
    discard_positions()
    # Join each span only to its first occurrence to avoid a quadratic self-join on frequent runs.
    first_occurrences = spans.groupBy("stretch").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    matched = lookup(spans, first_occurrences.filter("count > 1"), ["stretch"], "inner")
    duplicate_spans = matched.filter("place > first")
    lines_to_remove = duplicate_spans.groupBy("place.doc").agg(
        F.expr("flatten(collect_set(sequence(place.line, last_line))) AS doomed")
    )

    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    removed_lines = F.sort_array(F.array_distinct(F.coalesce("doomed", F.array())))
    # A shuffle hash join holds one partition of line numbers per task and avoids sorting the texts.
    annotated = lookup(
        workspace.rows, lines_to_remove.hint("shuffle_hash"), ["doc"]
    ).select(
        "*",
        expand_struct(
            F.struct(lines.alias("lines"), removed_lines.alias("removed_lines"))
        ),
    )
    deduplicated_text = F.expr(
        r"""IF(doomed IS NULL, text, array_join(transform(
            array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at]), '\n'))"""
    )
    outputs = {"n_lines": F.size("lines"), "removed_lines": F.col("removed_lines")}
    return workspace.finish(annotated, **{text: deduplicated_text} | outputs)


def _non_blank_lines(text: Column, word_limit: int) -> Column:
    """Return `(number, hash, words)` per non-blank line, capping `words` at `word_limit + 1`."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, r"\s+", word_limit + 1))
        fields = (
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.array_compact(F.transform(trimmed, to_line_struct))


def _winnow(lines: Column, min_run: int, gram: int) -> Column:
    """Return each window's minimum-hash position, with all spans that selected it as context."""
    window_size = min_run - gram + 1

    def start_indices(length: int) -> Column:
        return F.sequence(F.lit(0), F.size(lines) - length)

    def find_rightmost_minimum(gram_hashes: Column, start: Column) -> Column:
        candidates = [
            F.struct(
                gram_hashes[start + offset].alias("hash"),
                (-start - offset).alias("from_right"),
            )
            for offset in range(window_size)
        ]
        return -F.array_min(F.array(*candidates))["from_right"]

    def build_position(
        gram_hashes: Column, min_indices: Column, gram_index: Column
    ) -> Column:
        window_starts = F.sequence(
            F.greatest(gram_index - window_size + 1, F.lit(0)), gram_index
        )
        matching_starts = F.filter(
            window_starts, lambda start: F.get(min_indices, start) == gram_index
        )
        context_indices = let(
            matching_starts,
            lambda starts: F.sequence(starts[0], F.array_max(starts) + min_run - 1),
        )
        context = F.transform(context_indices, lambda index: lines[index])
        return _position_struct(gram_hashes[gram_index], context, min_run, min_run, 0)

    def select_positions(gram_hashes: Column) -> Column:
        return let(
            F.transform(
                start_indices(min_run),
                lambda start: find_rightmost_minimum(gram_hashes, start),
            ),
            lambda min_indices: F.transform(
                F.array_distinct(min_indices),
                lambda index: build_position(gram_hashes, min_indices, index),
            ),
        )

    hashes = F.transform(
        start_indices(gram),
        lambda start: F.xxhash64(
            *(lines[start + offset]["hash"] for offset in range(gram))
        ),
    )
    return F.when(F.size(lines) >= min_run, let(hashes, select_positions)).otherwise(
        F.array()
    )


def _long_line_positions(lines: Column, max_lines: int, passage_words: int) -> Column:
    """Return the positions of lines whose word count times `max_lines` exceeds `passage_words`."""

    def build_position(line: Column, index: Column) -> Column:
        context_start = F.greatest(index - max_lines + 1, F.lit(0))
        context = F.slice(lines, context_start + 1, index - context_start + max_lines)
        position = _position_struct(
            line["hash"], context, 1, max_lines, passage_words + 1
        )
        return F.when(line["words"] * max_lines > passage_words, position)

    return F.array_compact(F.transform(lines, build_position))


def _position_struct(
    fingerprint: Column, context: Column, min_lines: int, max_lines: int, min_words: int
) -> Column:
    """Build a struct of a fingerprint, its surrounding lines and the size limits for its spans."""
    limits = {"min_lines": min_lines, "max_lines": max_lines, "min_words": min_words}
    return F.struct(
        fingerprint.alias("fingerprint"),
        context.alias("context"),
        *(F.lit(limit).alias(name) for name, limit in limits.items()),
    )


def _expand_positions(positions: DataFrame) -> DataFrame:
    """Explode each position into all spans of its context that satisfy its size limits.

    A longer match is a chain of overlapping spans, so it is still detected in full.
    """
    candidate_spans_sql = """flatten(transform(sequence(min_lines, least(max_lines, size(context))), length ->
        transform(sequence(1, size(context) - length + 1), at -> slice(context, at, length))))"""
    word_count_sql = "aggregate(lines.words, 0, (total, words) -> total + words)"
    spans_sql = f"filter({candidate_spans_sql}, lines -> {word_count_sql} >= min_words)"
    return positions.selectExpr("doc", f"explode({spans_sql}) AS lines").selectExpr(
        "lines.hash AS stretch",
        "(doc, lines[0].number AS line) AS place",
        "element_at(lines, -1).number AS last_line",
    )
