"""Incrementally refresh the stored order summary by recomputing only the affected orders."""

from pyspark.sql import DataFrame

from orderloom.model import INVOICES
from orderloom.operators.joins import lookup
from orderloom.plans.reports.orders import order_summary
from orderloom.plans.upkeep.invoices import merge_changes
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Transaction
from orderloom.sources.tables import Ledger

SUMMARY_TABLE = "order_summary"
INVOICE_SUMMARY_COLUMNS = ["invoice_reference", "invoice_amount", "action"]


def touched_orders(ledger: Ledger, changes: DataFrame) -> DataFrame:
    """Return each distinct `order_id` linked to a changed invoice before or after the change."""
    existing_invoices = ledger.invoices.join(
        changes.select("invoice_id").distinct(), "invoice_id", "semi"
    )
    line_ids = (
        existing_invoices.select("order_line_id")
        .union(changes.select("order_line_id"))
        .distinct()
    )
    return (
        ledger.lines.join(line_ids, "order_line_id", "semi")
        .select("order_id")
        .distinct()
    )


def filter_ledger_by_orders(ledger: Ledger, orders: DataFrame) -> Ledger:
    """Filter the ledger to the given orders and their lines and invoices.

    The orders and lines are materialized to scratch so Spark has size statistics for them. When
    they are small, it can broadcast them and filter the large tables without a shuffle.
    """
    orders = materialize(orders, "touched-orders")
    line_keys = ledger.lines.select("order_line_id", "order_id")
    lines = materialize(line_keys.join(orders, "order_id", "semi"), "touched-lines")
    invoices = lookup(ledger.invoices, lines, ["order_line_id"], "semi")
    return ledger.replacing(
        purchase_orders=orders, order_lines=lines, invoices=invoices
    )


def refresh_order_summary(
    transaction: Transaction, ledger: Ledger, changes: DataFrame
) -> DataFrame:
    """Merge `changes` into the stored invoices and the stored `order_summary`.

    `ledger` provides the suppliers, orders and lines. Returns the changed summary rows with the
    values of the three invoice columns before (`old_`) and after (`new_`) the merge.
    """
    affected_order_ids = touched_orders(
        ledger.replacing(invoices=transaction.read(INVOICES.name)), changes
    )
    order_refs = (
        ledger.orders.join(affected_order_ids, "order_id", "semi")
        .select("order_ref")
        .distinct()
    )
    affected_orders = lookup(ledger.orders, order_refs, ["order_ref"], "semi")

    merge_changes(transaction, changes)
    merged_ledger = ledger.replacing(invoices=transaction.read(INVOICES.name))
    recomputed = order_summary(
        filter_ledger_by_orders(merged_ledger, affected_orders), ordered=False
    )

    invoice_struct = f"struct({', '.join(INVOICE_SUMMARY_COLUMNS)})"
    previous = transaction.read(SUMMARY_TABLE).selectExpr(
        "order_id", f"{invoice_struct} AS previous"
    )
    summary_diff = recomputed.join(previous, "order_id").filter(
        f"{invoice_struct} IS DISTINCT FROM previous"
    )
    changed_rows = materialize(summary_diff, "summary-changes")
    transaction.upsert(SUMMARY_TABLE, changed_rows, ["order_id"])

    diff_exprs = []
    for column in INVOICE_SUMMARY_COLUMNS:
        diff_exprs += [
            f"previous.{column} AS old_{column}",
            f"{column} AS new_{column}",
        ]
    return changed_rows.selectExpr("order_id", *diff_exprs)
