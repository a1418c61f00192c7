"""Jobs that return the violations of each type of declared constraint.

Each job takes a DataFrame with a unique `row_id` and the columns of a `Table`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import MONEY, Table
from orderloom.operators.faults import Check, fails_any, explode_faults, with_faults
from orderloom.operators.joins import lookup


def required_checks(
    table: Table, shown: Mapping[str, str] | None = None
) -> list[Check]:
    """Build a `not_null` check per required column. `shown` overrides a column's reported value."""
    return [
        Check(
            field.name,
            "not_null",
            f"{field.name} IS NULL",
            (shown or {}).get(field.name),
        )
        for field in table.fields
        if field.required
    ]


def width_checks(table: Table) -> list[Check]:
    """Build a `length` check per string column."""
    return [
        Check(field.name, "length", f"octet_length({field.name}) > {field.width}")
        for field in table.fields
        if field.width
    ]


def reference_checks(table: Table) -> list[Check]:
    """Build the `foreign_key` checks, which require the column added by `with_parent_flag`."""
    if table.parent is None:
        return []
    parent_key = table.parent.key
    status_codes = ", ".join(map(str, table.statuses))
    return [
        Check(
            parent_key,
            "foreign_key",
            f"{parent_key} IS NOT NULL AND has_parent IS NULL",
        ),
        Check("status_id", "foreign_key", f"status_id NOT IN ({status_codes})"),
    ]


def with_parent_flag(
    df: DataFrame, table: Table, parent_df: DataFrame, flag: str = "has_parent"
) -> DataFrame:
    """Add the column `flag`: true if the parent key is in `parent_df` at least once, else null."""
    key = table.parent.key
    return lookup(
        df, parent_df.select(key).distinct().selectExpr(key, f"true AS {flag}"), [key]
    )


def primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicate key, plus a single row for all null keys."""
    return (
        df.groupBy(F.col(table.key).alias("key_value"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(row_id) AS first_row_id"),
            F.expr("max(row_id) AS last_row_id"),
        )
        .filter("key_value IS NULL OR row_count > 1")
        .selectExpr(
            "first_row_id",
            "key_value",
            "IF(key_value IS NULL, 'null_key', 'duplicate') AS violation",
            "row_count",
            "last_row_id",
        )
    )


def unique_violations(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Return one row per duplicate non-null value.

    `key_count` distinguishes copies of one record from different records that share the value.
    """
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count(DISTINCT {table.key}) AS key_count"),
            F.expr("min(row_id) AS first_row_id"),
            F.expr("max(row_id) AS last_row_id"),
        )
        .filter("row_count > 1")
    )


def not_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per null value in a required column."""
    violations = explode_faults(with_faults(df, required_checks(table)), "row_id")
    return violations.select("row_id", "column_name")


def foreign_key_violations(
    df: DataFrame, table: Table, parent_df: DataFrame
) -> DataFrame:
    """Return one row per non-null parent id or status code that does not exist."""
    checked = with_faults(
        with_parent_flag(df, table, parent_df), reference_checks(table)
    )
    return explode_faults(checked, "row_id").selectExpr(
        "row_id", "column_name", "CAST(detail AS bigint) AS missing_value"
    )


def length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per string whose byte length exceeds its column's width."""
    exprs = [
        f"'{field.name}', {field.width}, {field.name}"
        for field in table.fields
        if field.width
    ]
    return (
        df.filter(fails_any(width_checks(table)))
        .selectExpr(
            "row_id",
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_name, max_bytes, text)",
        )
        .selectExpr(
            "*", "octet_length(text) AS actual_bytes", "length(text) AS actual_chars"
        )
        .filter("actual_bytes > max_bytes")
        .drop("text")
    )


def precision_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per amount that would be rounded or overflow when cast to `MONEY`."""
    cast_expr = f"try_cast({table.amount} AS {MONEY})"
    return df.filter(f"{cast_expr} IS DISTINCT FROM {table.amount}").selectExpr(
        "row_id",
        f"IF({cast_expr} IS NULL, 'overflow', 'rounded') AS outcome",
        f"{table.amount} AS given_amount",
        f"{cast_expr} AS stored_amount",
    )
