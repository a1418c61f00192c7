"""Reconciliation of purchase orders against invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import reference_key
from orderloom.functions.totals import money_or_zero, money_total
from orderloom.model import LINES, MONEY_TOTAL, ORDERS, PAID, SUPPLIERS
from orderloom.operators.joins import lookup, union_all
from orderloom.plans.reports.invoices import join_invoices_to_orders
from orderloom.sources.tables import Ledger

# Columns used as lookup keys during loads. None has a unique constraint.
LOOKUP_KEYS = {"supplier_name": SUPPLIERS, "order_ref": ORDERS, "order_line_ref": LINES}


def _get_lines_with_billing(ledger: Ledger) -> DataFrame:
    """Return one row per order line with its invoice count and billed and paid totals."""
    billing = ledger.invoices.groupBy("order_line_id").agg(
        F.expr("count(*) AS invoices"),
        F.expr("sum(invoice_amount) AS billed"),
        F.expr(f"sum(invoice_amount) FILTER (WHERE status_id = {PAID}) AS paid"),
    )
    return ledger.lines.join(billing, "order_line_id", "left")


def order_reconciliation(ledger: Ledger) -> DataFrame:
    """Return each order's header, line, invoiced and paid totals, with any discrepancies."""
    line_totals = (
        _get_lines_with_billing(ledger)
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(order_line_amount) AS ordered"),
            *(F.sum(name).alias(name) for name in ("invoices", "billed", "paid")),
        )
    )
    totals = ledger.orders.join(line_totals, "order_id", "left").select(
        "order_id",
        F.expr("order_total_amount AS order_total"),
        F.expr("coalesce(lines, 0) AS line_count"),
        money_or_zero("ordered").alias("line_total"),
        F.expr("coalesce(invoices, 0) AS invoice_count"),
        money_or_zero("billed").alias("invoice_total"),
        money_or_zero("paid").alias("paid_total"),
    )
    return totals.withColumns(
        {
            "header_gap": money_or_zero("order_total - line_total"),
            "unbilled": money_or_zero("line_total - invoice_total"),
        }
    )


def find_mismatched_lines(ledger: Ledger) -> DataFrame:
    """Find each order's line references that are unbilled, underbilled or overbilled.

    Instalments sharing a reference are aggregated, because their invoices may all link to one line.
    """
    return (
        _get_lines_with_billing(ledger)
        .groupBy("order_id", "order_line_ref")
        .agg(
            F.expr("count(*) AS line_count"),
            money_total("order_line_amount").alias("ordered_amount"),
            F.expr(f"CAST(sum(billed) AS {MONEY_TOTAL}) AS billed_amount"),
        )
        .filter("billed_amount IS DISTINCT FROM ordered_amount")
        .selectExpr(
            "*",
            """CASE WHEN billed_amount < ordered_amount THEN 'under'
                    WHEN billed_amount > ordered_amount THEN 'over'
                    ELSE 'unbilled' END AS verdict""",
        )
    )


def duplicate_invoices(ledger: Ledger) -> DataFrame:
    """Find invoices that duplicate an earlier one's supplier, amount and reference.

    References are compared ignoring case, spaces and punctuation. Each duplicate points to the
    first invoice in its group, so the output is linear rather than quadratic in the group size.
    """
    dedup_keys = ["supplier_id", "match_key", "invoice_amount"]
    keyed_invoices = ledger.invoices.filter("invoice_amount IS NOT NULL").withColumn(
        "match_key", reference_key("invoice_reference")
    )
    invoices = join_invoices_to_orders(
        ledger.replacing(invoices=keyed_invoices), "inner"
    )
    duplicate_groups = (
        invoices.groupBy(*dedup_keys)
        .agg(
            F.expr("min(invoice_id) AS first_invoice_id"),
            F.expr("count(*) AS group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        lookup(invoices, duplicate_groups, dedup_keys, "inner")
        .filter("invoice_id IS DISTINCT FROM first_invoice_id")
        .select("invoice_id", "first_invoice_id", *dedup_keys, "group_size")
    )


def find_ambiguous_keys(ledger: Ledger) -> DataFrame:
    """Find lookup key values shared by multiple rows, with the row count and ID range of each."""
    keys = union_all(
        ledger[table].selectExpr(
            f"'{name}' AS key_name", f"{name} AS key_value", f"{table.key} id"
        )
        for name, table in LOOKUP_KEYS.items()
    )
    return (
        keys.groupBy("key_name", "key_value")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(id) min_id"),
            F.expr("max(id) max_id"),
        )
        .filter("row_count > 1")
    )
