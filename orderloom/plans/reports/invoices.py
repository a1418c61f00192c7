"""Invoice details, and invoice aggregates by order and by order reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.statuses import status_name
from orderloom.functions.totals import money_total
from orderloom.model import INVOICE_STATUSES
from orderloom.operators.joins import lookup
from orderloom.sources.tables import Ledger

# Length of a reference such as `INV_K7Q2M.3` without its sequence number suffix.
INVOICE_PREFIX_LENGTH = 9


def join_invoices_to_orders(ledger: Ledger, how: str = "left") -> DataFrame:
    """Enrich invoices with their line's reference, amount and status and their order's columns.

    With `how="inner"`, invoices with no matching line or order are dropped.
    """
    lines = ledger.lines.selectExpr(
        "order_line_id",
        "order_id AS line_order_id",
        "order_line_ref",
        "order_line_amount",
        "status_id AS line_status_id",
    )
    orders = ledger.orders.selectExpr(
        "order_id AS line_order_id",
        "order_id",
        "order_ref",
        "order_date",
        "supplier_id",
        "status_id AS order_status_id",
    )
    # A plain join of two stored tables allows skew splitting and pushes key filters to both scans.
    with_lines = ledger.invoices.join(lines, "order_line_id", how)
    return lookup(with_lines, orders, ["line_order_id"], how).drop("line_order_id")


def aggregate_invoices_per_order(
    ledger: Ledger, **measures: tuple[str, str]
) -> DataFrame:
    """Aggregate invoices to one row per `order_id`, omitting orders without invoices.

    Each measure pairs `sum`, `min` or `max` with a SQL expression over invoice columns.
    Pre-aggregating by line adds no shuffle and makes the join key unique on both sides.
    """
    per_line = ledger.invoices.groupBy("order_line_id").agg(
        *(
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in measures.items()
        )
    )
    return (
        per_line.join(ledger.lines.select("order_line_id", "order_id"), "order_line_id")
        .groupBy("order_id")
        .agg(
            *(
                F.expr(f"{agg_fn}({name}) AS {name}")
                for name, (agg_fn, _) in measures.items()
            )
        )
    )


def invoice_details(ledger: Ledger) -> DataFrame:
    """Return all invoices with their status name, line reference and order, where available."""
    return join_invoices_to_orders(ledger).select(
        "invoice_id",
        "invoice_reference",
        "invoice_date",
        status_name("status_id", INVOICE_STATUSES).alias("invoice_status"),
        "invoice_hold_reason",
        "invoice_amount",
        "invoice_description",
        "order_line_id",
        "order_line_ref",
        "order_ref",
        "order_id",
    )


def order_invoice_rollup(ledger: Ledger) -> DataFrame:
    """Roll up invoice totals and references by order reference, grouping orphans under null."""
    return roll_up_invoices(join_invoices_to_orders(ledger))


def roll_up_invoices(
    invoices: DataFrame, key: str = "order_ref", split_by: Sequence[str] = ()
) -> DataFrame:
    """Return the total, the minimum reference's prefix and the date-ordered references per key.

    References are concatenated into one string, which is never truncated. Aggregating by day
    first distributes the sort for blanket orders, so the final task only concatenates one sorted
    string per day. `split_by` adds grouping columns to the daily step; for a given key and day,
    all invoices with a non-null reference must stay in the same group.
    """
    daily_rollup = invoices.groupBy(key, "invoice_date", *split_by).agg(
        F.expr("sum(invoice_amount) AS amount"),
        F.expr("min(invoice_reference) AS smallest"),
        _concat_ordered("invoice_reference", order="invoice_reference").alias("piece"),
    )
    return daily_rollup.groupBy(key).agg(
        money_total("amount").alias("invoice_amount"),
        F.expr(
            f"substr(min(smallest), 1, {INVOICE_PREFIX_LENGTH}) AS invoice_reference"
        ),
        _concat_ordered("piece", order="invoice_date NULLS LAST").alias(
            "invoice_references_concat"
        ),
    )


def _concat_ordered(column: str, order: str) -> Column:
    return F.expr(f"listagg({column}, '|') WITHIN GROUP (ORDER BY {order})")
