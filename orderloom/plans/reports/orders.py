"""Reports with one row per order."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import money_text
from orderloom.functions.dates import period_text
from orderloom.functions.references import order_number
from orderloom.functions.statuses import status_name
from orderloom.functions.text import title_case
from orderloom.model import ORDER_STATUSES
from orderloom.operators.joins import lookup, semi_join, repartition_for_reuse
from orderloom.operators.ranking import filter_by_rank
from orderloom.plans.reports.actions import URGENCY, action_for
from orderloom.plans.reports.invoices import (
    aggregate_invoices_per_order,
    join_invoices_to_orders,
    order_invoice_rollup,
    roll_up_invoices,
)
from orderloom.sources.tables import Ledger


def sort_by_date_desc(orders: DataFrame) -> DataFrame:
    """Sort by order date descending. `order_id` breaks ties and spreads skewed dates over tasks."""
    return orders.orderBy(F.desc("order_date"), "order_id")


def order_summary(ledger: Ledger, ordered: bool = True) -> DataFrame:
    """Return each order's period, supplier, totals, status, first invoice reference and action.

    Orders that share a reference show their combined invoices, but each has its own action.
    Rows are sorted newest first; pass `ordered=False` to skip the sort.
    """
    suppliers = ledger.suppliers.select("supplier_id", "supplier_name")
    enriched = _orders_with_billing(ledger).join(suppliers, "supplier_id", "left")
    return (sort_by_date_desc(enriched) if ordered else enriched).select(
        "order_id",
        order_number("order_ref").alias("order_reference"),
        period_text("order_date").alias("order_period"),
        "supplier_name",
        money_text("order_total_amount").alias("order_total_amount"),
        F.col("order_total_amount").alias("order_total_amount_nbr"),
        status_name("status_id", ORDER_STATUSES).alias("order_status"),
        F.coalesce("pooled_reference", "own_reference").alias("invoice_reference"),
        money_text("coalesce(pooled_amount, own_amount)").alias("invoice_amount"),
        action_for("urgency").alias("action"),
    )


def _orders_with_billing(ledger: Ledger) -> DataFrame:
    """Add invoice aggregates per order and, where orders share a reference, per reference.

    Both consumers of `invoice_aggs` need all three measures, so Spark scans invoices and
    lines once and reuses the shuffle output.
    """
    invoice_aggs = aggregate_invoices_per_order(
        ledger,
        own_reference=("min", "invoice_reference"),
        own_amount=("sum", "coalesce(invoice_amount, 0)"),
        urgency=("max", URGENCY),
    )
    orders = ledger.orders.join(invoice_aggs, "order_id", "left")
    shared_ref_aggs = (
        orders.groupBy("order_ref")
        .agg(
            F.expr("min(own_reference) AS pooled_reference"),
            F.expr("sum(own_amount) AS pooled_amount"),
            F.expr("count(*) > 1 AND count(urgency) > 0 AS is_pooled"),
        )
        .filter("is_pooled")
    )
    return lookup(orders, shared_ref_aggs, ["order_ref"])


def order_full_details(ledger: Ledger) -> DataFrame:
    """Return all orders with raw and formatted values, invoice rollup and action, newest first.

    Invoices and lines are joined once, and the result is reused for the rollup and the action.
    """
    invoices = join_invoices_to_orders(ledger, "inner").selectExpr(
        *(
            "order_id",
            "order_ref",
            "invoice_date",
            "invoice_reference",
            "invoice_amount",
        ),
        f"{URGENCY} AS urgency",
        # Null references are not concatenated, so salt those rows to reduce blanket order skew.
        "IF(invoice_reference IS NULL, invoice_id % 1024, NULL) AS salt",
    )
    invoices = repartition_for_reuse(invoices, ["order_ref", "invoice_date", "salt"])
    urgencies = invoices.groupBy("order_id").agg(F.max("urgency").alias("urgency"))
    orders = ledger.orders.join(urgencies, "order_id", "left")
    enriched = lookup(
        orders, roll_up_invoices(invoices, split_by=["salt"]), ["order_ref"]
    )
    suppliers = ledger.suppliers.select(
        "supplier_id",
        F.col("supplier_id").alias("known_supplier_id"),
        title_case("supplier_name").alias("supplier_name"),
    )
    return sort_by_date_desc(enriched.join(suppliers, "supplier_id", "left")).select(
        "order_id",
        order_number("order_ref").alias("order_reference"),
        period_text("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_date"),
        "order_description",
        money_text("order_total_amount").alias("order_total_amount"),
        F.col("order_total_amount").alias("order_total_amount_nbr"),
        status_name("status_id", ORDER_STATUSES).alias("order_status"),
        "supplier_name",
        "invoice_reference",
        money_text("invoice_amount").alias("invoice_amount"),
        action_for("urgency").alias("action"),
        F.col("known_supplier_id").alias("supplier_id"),
        "invoice_references_concat",
    )


def get_nth_highest_orders(
    ledger: Ledger, n: int, rank_by: Literal["amount", "text"], probe: bool = True
) -> DataFrame:
    """Return the orders at rank n by total, including ties, or no rows if a tie skips that rank.

    `rank_by="text"` compares formatted totals lexicographically, so 800.00 ranks above
    250,000.00. It exists for compatibility with reports that rank this way.

    With `probe`, the matching keys are collected eagerly so that lines and invoices are filtered
    instead of shuffled. Without it the plan is fully lazy, as a view requires.
    """
    measures = {"amount": F.col, "text": money_text}
    if rank_by not in measures:
        raise ValueError(f"rank_by is 'amount' or 'text', not {rank_by!r}")
    with_measure = ledger.orders.withColumn(
        "measure", measures[rank_by]("order_total_amount")
    )
    nth_orders = filter_by_rank(with_measure, "measure", n)

    same_ref_orders = semi_join(ledger.orders, nth_orders, "order_ref", probe)
    lines = semi_join(ledger.lines, same_ref_orders, "order_id", probe)
    invoices = semi_join(ledger.invoices, lines, "order_line_id", probe)
    subset = ledger.replacing(
        purchase_orders=same_ref_orders, order_lines=lines, invoices=invoices
    )
    return (
        lookup(nth_orders, order_invoice_rollup(subset), ["order_ref"])
        .join(ledger.suppliers, "supplier_id", "left")
        .select(
            "order_id",
            order_number("order_ref").alias("order_reference"),
            period_text("order_date").alias("order_date"),
            title_case("supplier_name").alias("supplier_name"),
            money_text("order_total_amount").alias("order_total_amount"),
            status_name("status_id", ORDER_STATUSES).alias("order_status"),
            F.col("invoice_references_concat").alias("invoice_references"),
        )
    )


def second_highest_order(ledger: Ledger, probe: bool = True) -> DataFrame:
    """Return the orders ranked second by formatted total, compared lexicographically."""
    return get_nth_highest_orders(ledger, 2, rank_by="text", probe=probe)
