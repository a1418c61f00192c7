"""Audit a stored ledger for constraint violations introduced by unvalidated merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import LEDGER_TABLES, Table
from orderloom.operators.faults import Check, fails_any
from orderloom.operators.joins import lookup, union_all
from orderloom.plans.integrity.constraints import (
    reference_checks,
    required_checks,
    width_checks,
    with_parent_flag,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Ledger

_CONSTRAINT_KEY = ["table_name", "column_name", "rule"]


def audit_ledger(ledger: Ledger) -> DataFrame:
    """Return one row per declared constraint and `offending_id`, with a null id if it passes.

    `violation_count` is the number of rows that violate the constraint, `filled_count` the number
    of non-null values in its column, and `detail` the invalid value. Text is checked as stored,
    and a parent counts as present even if it is itself invalid. The ledger is not modified.
    """
    violations = union_all(_find_violations(ledger, table) for table in LEDGER_TABLES)
    violations_by_id = violations.groupBy(*_CONSTRAINT_KEY, "offending_id").agg(
        F.expr("count(*) AS rows"), F.expr("min(detail) AS detail")
    )
    violations_by_id = materialize(violations_by_id, "offenders")
    counts = violations_by_id.groupBy(*_CONSTRAINT_KEY).agg(
        F.sum("rows").alias("violation_count")
    )
    constraints = union_all(
        _list_constraints(ledger[table], table) for table in LEDGER_TABLES
    )
    # Safe to broadcast: one row per declared constraint, regardless of ledger size.
    totals = materialize(
        constraints.join(counts, _CONSTRAINT_KEY, "left").fillna(0), "constraints"
    )
    failed = violations_by_id.join(F.broadcast(totals), _CONSTRAINT_KEY)
    return union_all(
        [failed, totals.filter("violation_count = 0")], fill_missing=True
    ).select(
        *_CONSTRAINT_KEY, "offending_id", "violation_count", "filled_count", "detail"
    )


def _unique_columns(table: Table) -> list[str]:
    return [table.key, *(field.name for field in table.fields if field.unique)]


def _build_checks(table: Table) -> list[Check]:
    key, *unique_columns = _unique_columns(table)
    return [
        Check(key, "primary_key", f"{key} IS NULL OR {key}_repeats"),
        *(Check(column, "unique", f"{column}_repeats") for column in unique_columns),
        *required_checks(table),
        *reference_checks(table),
        *width_checks(table),
    ]


def _find_violations(ledger: Ledger, table: Table) -> DataFrame:
    """Return one row per table row and violated constraint."""
    df = ledger[table]
    for column in _unique_columns(table):
        dup_flags = (
            ledger[table]
            .groupBy(column)
            .agg(F.expr(f"count(*) > 1 AS {column}_repeats"))
        )
        df = lookup(df, dup_flags.filter(f"{column}_repeats"), [column])
    if table.parent:
        df = with_parent_flag(df, table, ledger[table.parent])
    checks = _build_checks(table)
    stack_args = ", ".join(
        f"'{check.column}', '{check.rule}', {check.fails_when}, string({check.column})"
        for check in checks
    )
    unpivoted = df.filter(fails_any(checks)).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS offending_id",
        f"stack({len(checks)}, {stack_args}) AS (column_name, rule, is_broken, detail)",
    )
    return unpivoted.filter("is_broken").fillna({"detail": "(missing)"})


def _list_constraints(df: DataFrame, table: Table) -> DataFrame:
    checks = _build_checks(table)
    non_null_counts = df.agg(
        *(F.count(column).alias(column) for column in table.columns)
    )
    stack_args = ", ".join(
        f"'{check.column}', '{check.rule}', {check.column}" for check in checks
    )
    return non_null_counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(checks)}, {stack_args}) AS (column_name, rule, filled_count)",
    )
