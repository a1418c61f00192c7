"""Heuristic text quality rules, evaluated as a short-circuit cascade of Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import WORD, Workspace, expand_struct, text_or_empty

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Language-independent SQL predicates that reject a document. They may reference `text`, `words`,
# `lines` (non-blank lines only) and the `MEASURES` columns.
RULES = {
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "duplicate_lines": """n_dup_lines > 0.3 * size(lines)
        AND length(concat_ws('', array_distinct(lines))) < 0.8 * length(concat_ws('', lines))""",
    "bullets": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•‣◦]')) > 0.9 * size(lines)",
    "ellipses": """size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))
        > 0.3 * size(lines)""",
    "shouting": r"regexp_count(text, r'\p{Lu}{2,}') > 0.5 * n_words",
    "few_letters": r"regexp_count(text, r'\s[^\s\p{L}]++(?!\S)') > 0.3 * n_words",
    "placeholder": "contains(text, 'Lorem ipsum') OR contains(text, 'lorem ipsum')",
    "broken_encoding": r"regexp_count(text, r'\uFFFD') > 0.01 * n_words",
}


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and evaluation cost, measured on a sample."""

    name: str
    rejected_share: float
    nanoseconds_per_row: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds_per_row, 1.0)


def check_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    text: str = "text",
    sample_rows: int = 2000,
) -> DataFrame:
    """Run `apply_cascade` with the rules ordered by `profile_rules` on `docs`.

    The order depends on timings and may vary between runs. It affects the cost and which rule
    `rejected_by` reports when several fail, but never the metrics or whether a row is kept.
    """
    profiles = profile_rules(docs, rules, text, sample_rows)
    return apply_cascade(
        docs, {profile.name: rules[profile.name] for profile in profiles}, text
    )


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    text: str = "text",
    sample_rows: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` rows and sort by descending rejection per cost.

    Only rows that pass the base rule are counted, since no others reach the cascade. Rules that
    reject nothing are sorted cheapest first. If no sampled row passes, the input order is kept.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = docs.select(text_or_empty(text).alias("text")).sample(fraction, seed=0)
    # Array elements are evaluated in order, so the executor clock is read around each rule.
    clock_sql = "CAST(reflect('java.lang.System', 'nanoTime') AS bigint)"
    trace_sql = ", ".join(
        [clock_sql, *(f"IF({rule}, 1L, 0L), {clock_sql}" for rule in rules.values())]
    )
    traces_df = _with_base_measures(sample_df).selectExpr(
        f"IF(base_failed, NULL, array({trace_sql})) AS trace"
    )
    agg_exprs = [
        f"(avg(trace[{i + 1}]) AS share, avg(trace[{i + 2}] - trace[{i}]) AS cost)"
        for i in range(0, 2 * len(rules), 2)
    ]
    (rule_stats,) = traces_df.selectExpr(f"array({', '.join(agg_exprs)})").first()
    profiles = [
        RuleProfile(name, rate or 0.0, cost or 0.0)
        for name, (rate, cost) in zip(rules, rule_stats)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejection_per_cost, profile.nanoseconds_per_row),
    )


def apply_cascade(
    docs: DataFrame, rules: Mapping[str, str], text: str = "text"
) -> DataFrame:
    """Evaluate `rules` in order and add the `MEASURES`, `base_failed`, `rejected_by` and `kept`.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    counts the characters `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in repeated trigrams. `rejected_by` is `base` or the
    first matching rule; later rules are not evaluated. A null predicate result counts as a pass.

    Each row is processed independently and in full, so there is no shuffle, duplicate rows get
    identical results and empty input gives empty output. Null and empty texts get zero for every
    metric and fail the base rule. Other columns pass through, including nulls, unless their names
    collide with an output column.
    """
    workspace = Workspace(docs, text=text_or_empty(text))
    rejected_by = F.when(F.col("base_failed"), "base")
    for name, rule in rules.items():
        rejected_by = rejected_by.when(F.expr(rule), name)
    checked_df = _with_base_measures(workspace.rows).select(
        "*", expand_struct(F.struct(rejected_by.alias("rejected_by")))
    )
    is_kept = F.col("rejected_by").isNull()
    return workspace.finish(
        checked_df, *MEASURES, "base_failed", "rejected_by", kept=is_kept
    )


def _with_base_measures(rows: DataFrame) -> DataFrame:
    rows = _with_columns_computed_once(
        rows,
        words=f"regexp_extract_all(text, r'{WORD}', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    )
    # Sorting makes equal trigrams adjacent. The last two are incomplete, so they never match.
    rows = rows.selectExpr(
        "*",
        "slice(words, 2, size(words)) AS second",
        "slice(words, 3, size(words)) AS third",
        "sequence(1, greatest(size(words), 1)) AS start",
    )
    rows = _with_columns_computed_once(
        rows, windows="sort_array(arrays_zip(words, second, third, start))"
    )
    current = "windows[at]"
    previous = "windows[at - 1]"
    is_duplicate = " AND ".join(
        f"{current}.{field} = {previous}.{field}"
        for field in ("third", "second", "words")
    )
    word_positions = ", ".join(
        f"{window}.start + {offset}"
        for window in (current, previous)
        for offset in range(3)
    )
    measures = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"""IF(size(words) < 4, 0, size(array_distinct(flatten(transform(
            filter(sequence(1, size(words) - 1), at -> {is_duplicate}), at -> array({word_positions}))))))""",
    }
    rows = _with_columns_computed_once(
        rows, **{name: f"bigint({sql})" for name, sql in measures.items()}
    )
    return rows.withColumn("base_failed", F.expr(BASE_RULE))


def _with_columns_computed_once(rows: DataFrame, **expressions: str) -> DataFrame:
    columns = (F.expr(sql).alias(name) for name, sql in expressions.items())
    return rows.select("*", expand_struct(F.struct(*columns)))
