"""Pending invoice reports: aging, hold reasons, supplier actions and daily balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.totals import money_or_zero, money_total
from orderloom.model import CHANGE_ORDER, IS_DELETE, PENDING
from orderloom.operators.joins import get_latest_per_key
from orderloom.operators.numbering import running_totals
from orderloom.plans.reports.actions import (
    OK,
    TO_FOLLOW_UP,
    TO_VERIFY,
    UNKNOWN,
    orders_with_action,
)
from orderloom.plans.reports.invoices import join_invoices_to_orders
from orderloom.sources.tables import Ledger

_IS_PENDING = f"status_id = {PENDING}"
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days

_ACTION_COUNTS = {
    "follow_up_orders": TO_FOLLOW_UP,
    "verify_orders": TO_VERIFY,
    "ok_orders": OK,
    "unknown_orders": UNKNOWN,
}


def compute_invoice_aging(ledger: Ledger, closing_date: date) -> DataFrame:
    """Aggregate pending invoices by supplier and aging bucket. Orphans share a null supplier."""
    age_band_sql = """CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age < 0 THEN 'future'
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 60 THEN '31-60'
        WHEN age <= 90 THEN '61-90'
        ELSE 'over 90'
    END"""
    return (
        join_invoices_to_orders(ledger)
        .filter(_IS_PENDING)
        .withColumn("age", F.datediff(F.lit(closing_date), "invoice_date"))
        .groupBy("supplier_id", F.expr(age_band_sql).alias("age_band"))
        .agg(
            F.expr("count(*) AS invoice_count"),
            money_total("invoice_amount").alias("pending_amount"),
            F.expr("min(invoice_date) AS oldest_date"),
        )
    )


def summarize_hold_reasons(ledger: Ledger) -> DataFrame:
    """Aggregate pending invoices, amounts, orders and suppliers by case-insensitive hold reason.

    Each order has one supplier, so aggregating by order and then by supplier counts both exactly
    and avoids the row expansion that two distinct counts would cause.
    """
    hold_reason = F.expr("nullif(lower(trim(invoice_hold_reason)), '') AS hold_reason")
    per_order = (
        join_invoices_to_orders(ledger)
        .filter(_IS_PENDING)
        .groupBy(hold_reason, "supplier_id", "order_id")
        .agg(F.expr("count(*) AS invoices"), F.expr("sum(invoice_amount) AS amount"))
    )
    return per_order.groupBy("hold_reason").agg(
        F.expr("sum(invoices) AS invoice_count"),
        money_total("amount").alias("pending_amount"),
        F.expr("count(order_id) AS order_count"),
        F.expr("count(DISTINCT supplier_id) AS supplier_count"),
    )


def summarize_supplier_actions(ledger: Ledger) -> DataFrame:
    """Count each supplier's orders by action and find its oldest order that needs follow-up."""
    needs_follow_up = f"action = '{TO_FOLLOW_UP}'"
    count_exprs = [
        f"count_if(action = '{action}') AS {name}"
        for name, action in _ACTION_COUNTS.items()
    ]
    per_supplier = (
        orders_with_action(ledger)
        .groupBy("supplier_id")
        .agg(
            *map(F.expr, count_exprs),
            F.expr(
                f"sum(order_total_amount) FILTER (WHERE {needs_follow_up}) AS chased"
            ),
            F.expr(
                f"min(struct(order_date, order_id)) FILTER (WHERE {needs_follow_up}) AS oldest"
            ),
        )
    )
    return ledger.suppliers.join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        *(F.expr(f"coalesce({name}, 0) AS {name}") for name in _ACTION_COUNTS),
        money_or_zero("chased").alias("follow_up_total"),
        F.expr("oldest.order_id AS oldest_follow_up_id"),
    )


def compute_daily_pending_balance(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the end-of-day count and amount of pending invoices for each day with a change.

    Each invoice contributes the delta between its consecutive end-of-day states, and the balance
    is the running sum of those deltas. This avoids cross joining invoices with days.
    """
    dated_changes = changes.selectExpr(
        "*", "unix_date(CAST(changed_at AS date)) AS day_no"
    )
    initial_states = invoices.filter(_IS_PENDING).selectExpr(
        "invoice_id", f"{-_MAX_EPOCH_DAY} AS day_no", "1 AS pending", "invoice_amount"
    )
    updates = dated_changes.selectExpr(
        "*", f"IF({_IS_PENDING} AND NOT {IS_DELETE}, 1, 0) AS pending"
    ).select(*initial_states.columns, *CHANGE_ORDER)
    end_of_day_states = get_latest_per_key(
        updates, ["invoice_id", "day_no"], CHANGE_ORDER
    )
    states = initial_states.unionByName(
        end_of_day_states.select(initial_states.columns)
    ).selectExpr("*", "IF(pending = 1, coalesce(invoice_amount, 0), 0) AS owed")
    # Each window partition has one row per day the invoice changed, not one per change.
    invoice_window = "OVER (PARTITION BY invoice_id ORDER BY day_no)"
    deltas = states.selectExpr(
        "day_no",
        f"pending - lag(pending, 1, 0) {invoice_window} AS count_move",
        f"owed - lag(owed, 1, 0) {invoice_window} AS amount_move",
        "0 AS changes",
    )
    distinct_changes = (
        dated_changes.select("day_no", "change_id")
        .distinct()
        .selectExpr("day_no", "0", "0", "1")
    )
    daily_deltas = (
        deltas.union(distinct_changes)
        .groupBy("day_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count_move", "amount_move", "changes")
            )
        )
    )
    balances = running_totals(
        daily_deltas,
        "day_no",
        {"pending_count": "count_move", "owed": "amount_move"},
        _MAX_EPOCH_DAY,
    )
    return balances.filter("changes > 0").select(
        F.expr("date_from_unix_date(day_no) AS balance_day"),
        "pending_count",
        money_or_zero("owed").alias("pending_amount"),
        F.expr("changes AS change_count"),
    )
