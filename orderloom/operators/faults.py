"""Row-level validation checks that record errors instead of failing the job."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Check(NamedTuple):
    """A validation check: `column` violates `rule` when the SQL predicate `fails_when` is true.

    `shown` is an optional SQL expression for the value to report. It defaults to the column.
    """

    column: str
    rule: str
    fails_when: str
    shown: str | None = None


def fails_any(checks: Sequence[Check]) -> str:
    """Build a SQL predicate that is true if a row fails any check. It never evaluates to null."""
    return (
        "coalesce("
        + " OR ".join(f"({check.fails_when})" for check in checks)
        + ", false)"
    )


def with_faults(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `faults`: null for valid rows, else an array with a non-null entry per invalid column.

    Only the first failing check for each column is reported, so list specific checks first.
    """
    branches_by_column = defaultdict(list)
    for check in checks:
        detail_sql = (
            f"coalesce(CAST({check.shown or check.column} AS string), '(missing)')"
        )
        branches_by_column[check.column].append(
            f"WHEN {check.fails_when} THEN named_struct("
            f"'column_name', '{check.column}', 'rule', '{check.rule}', 'detail', {detail_sql})"
        )
    cases_sql = ", ".join(
        f"CASE {' '.join(branches)} END" for branches in branches_by_column.values()
    )
    return df.selectExpr(
        "*", f"IF({fails_any(checks)}, array({cases_sql}), NULL) AS faults"
    )


def explode_faults(df: DataFrame, *select_exprs: str) -> DataFrame:
    """Return one row per fault with `select_exprs`, `column_name`, `rule` and `detail`."""
    return (
        df.filter("faults IS NOT NULL")
        .selectExpr(*select_exprs, "inline(faults)")
        .filter("rule IS NOT NULL")
    )
