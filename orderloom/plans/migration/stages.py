"""Transformation and validation of staging rows for each migration stage.

Each stage returns its input rows cast to the target table's types, without primary keys, plus two
validation columns: `faults` is non-null for a rejected row, and `dropped` is true for a row
that is skipped without an error. Metadata columns, such as `src_seq`, are passed through.
`scope` lists the columns that partition lookups and uniqueness checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import clean_amount, is_overflow
from orderloom.functions.contacts import supplier_columns
from orderloom.functions.dates import clean_date, invalid_date
from orderloom.functions.references import header_ref, is_header, is_line
from orderloom.functions.statuses import status_code
from orderloom.model import (
    INVOICES,
    INVOICE_STATUSES,
    LINES,
    ORDERS,
    ORDER_STATUSES,
    SUPPLIERS,
    SUPPLIER_VALUE_COLUMNS,
    RAW_COLUMNS,
    Table,
)
from orderloom.operators.faults import Check, fails_any, with_faults
from orderloom.operators.joins import lookup, lookup_max, lookup_unique_match, anti_join
from orderloom.plans.integrity.constraints import required_checks, width_checks

IS_LOADABLE = "faults IS NULL AND NOT dropped"

SUPPLIER_CHECKS = required_checks(SUPPLIERS) + width_checks(SUPPLIERS)


def supplier_candidates(staging: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate suppliers after cleaning phone numbers, keeping the lowest `src_seq` of each.

    `sound` is true if the candidate passes all row-level checks.
    """
    return (
        staging.select(*scope, "src_seq", *supplier_columns())
        .groupBy(*scope, *SUPPLIER_VALUE_COLUMNS)
        .agg(
            F.expr("min(src_seq) AS src_seq"),
            F.expr(f"bool_and(NOT {fails_any(SUPPLIER_CHECKS)}) AS sound"),
        )
    )


def validate_suppliers(
    candidates: DataFrame, existing: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate the `supplier_candidates` that are not already in `existing`.

    Email addresses must be unique. On a conflict, an existing supplier takes precedence,
    followed by the earliest candidate that passes the other checks.
    """
    candidates = candidates.withColumn("claim", F.expr("IF(sound, supp_email, NULL)"))
    emails = candidates.select(*scope, "src_seq", "claim")
    if existing is not None:
        candidates = anti_join(
            candidates,
            existing.select(SUPPLIER_VALUE_COLUMNS).distinct(),
            SUPPLIER_VALUE_COLUMNS,
        )
        emails = emails.union(
            existing.selectExpr(*scope, "NULL AS src_seq", "supp_email")
        )
    duplicate_emails = (
        emails.groupBy(*scope, "claim")
        .agg(
            F.expr("count(*) > 1 AS contested"),
            F.expr("IF(bool_or(src_seq IS NULL), NULL, min(src_seq)) AS owner"),
        )
        .filter("contested")
    )
    unique_email_check = Check(
        "supp_email", "unique", "contested AND owner IS DISTINCT FROM src_seq"
    )
    joined = lookup(candidates, duplicate_emails, [*scope, "claim"])
    return with_faults(joined, [*SUPPLIER_CHECKS, unique_email_check]).selectExpr(
        *scope, "src_seq", *SUPPLIER_VALUE_COLUMNS, "faults", "false AS dropped"
    )


def screen_orders(
    staging: DataFrame, suppliers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate order headers and resolve suppliers by name, marking unknown statuses as dropped."""
    headers = staging.filter(is_header("order_ref")).select(
        *_origin(staging),
        "order_ref",
        "order_description",
        "supplier_name",
        F.col("order_date").alias("typed_date"),
        F.col("order_total_amount").alias("typed_amount"),
        clean_date("order_date").alias("order_date"),
        clean_amount("order_total_amount").alias("order_total_amount"),
        status_code("order_status", ORDER_STATUSES).alias("status_id"),
    )
    source_columns = {
        "order_date": "typed_date",
        "order_total_amount": "typed_amount",
        "supplier_id": "supplier_name",
    }
    checks = [
        _date_check("order_date"),
        _amount_check(ORDERS),
        Check("supplier_id", "ambiguous_lookup", "matches > 1", "supplier_name"),
        *required_checks(ORDERS, source_columns),
        *width_checks(ORDERS),
    ]
    joined = lookup_unique_match(
        headers, suppliers, [*scope, "supplier_name"], "supplier_id"
    )
    return with_faults(joined, checks).selectExpr(
        *_origin(staging),
        *ORDERS.columns[1:],
        "IF(status_id IS NULL, NULL, faults) AS faults",
        "status_id IS NULL AS dropped",
    )


def screen_lines(
    staging: DataFrame, orders: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate order lines and resolve their orders by reference prefix, keeping duplicates."""
    lines = staging.filter(is_line("order_ref")).select(
        *_origin(staging),
        "order_description",
        "order_status",
        F.col("order_ref").alias("order_line_ref"),
        header_ref("order_ref").alias("order_ref"),
        F.col("order_line_amount").alias("typed_amount"),
        clean_amount("order_line_amount").alias("order_line_amount"),
        status_code("order_status", ORDER_STATUSES).alias("status_id"),
    )
    source_columns = {
        "order_id": "order_ref",
        "order_line_amount": "typed_amount",
        "status_id": "order_status",
    }
    checks = [
        _amount_check(LINES),
        Check("order_id", "ambiguous_lookup", "matches > 1", "order_ref"),
        *required_checks(LINES, source_columns),
        *width_checks(LINES),
    ]
    joined = lookup_unique_match(lines, orders, [*scope, "order_ref"], "order_id")
    return with_faults(joined, checks).selectExpr(
        *_origin(staging), *LINES.columns[1:], "faults", "false AS dropped"
    )


def validate_invoice_candidates(staging: DataFrame) -> DataFrame:
    """Parse an invoice from every staging row, even a blank one, and add its `faults`."""
    invoices = staging.select(
        *_origin(staging),
        "invoice_reference",
        "invoice_hold_reason",
        "invoice_description",
        F.col("order_ref").alias("order_line_ref"),
        F.col("invoice_date").alias("typed_date"),
        F.col("invoice_amount").alias("typed_amount"),
        clean_date("invoice_date").alias("invoice_date"),
        clean_amount("invoice_amount").alias("invoice_amount"),
        status_code("invoice_status", INVOICE_STATUSES).alias("status_id"),
    )
    checks = [
        _date_check("invoice_date"),
        _amount_check(INVOICES),
        *width_checks(INVOICES),
    ]
    return with_faults(invoices, checks)


def screen_invoices(staging: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each invoice to the latest line by reference, marking valid unmatched ones as dropped."""
    joined = lookup_max(
        validate_invoice_candidates(staging), lines, ["order_line_ref"], "order_line_id"
    )
    return joined.selectExpr(
        *_origin(staging),
        *INVOICES.columns[1:],
        "faults",
        "faults IS NULL AND order_line_id IS NULL AS dropped",
    )


def _origin(staging: DataFrame) -> list[str]:
    return [column for column in staging.columns if column not in RAW_COLUMNS]


def _date_check(column: str) -> Check:
    return Check(
        column, "invalid_date", invalid_date("typed_date", column), "typed_date"
    )


def _amount_check(table: Table) -> Check:
    overflow_condition = is_overflow("typed_amount", table.amount)
    return Check(table.amount, "precision", overflow_condition, "typed_amount")
