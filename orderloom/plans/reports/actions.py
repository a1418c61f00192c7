"""Derive each order's follow-up action from its invoice statuses.

Each invoice has an urgency level, and the highest one determines the order's action. Because
the rule is a max aggregate, it can be computed on subsets of the invoices and merged later.
"""

from pyspark.sql import DataFrame

from orderloom.functions.rule import rule
from orderloom.model import PAID, PENDING
from orderloom.plans.reports.invoices import aggregate_invoices_per_order
from orderloom.sources.tables import Ledger

# Actions in ascending order of urgency.
OK = "OK"
UNKNOWN = "Unknown Status"
TO_VERIFY = "To verify"
TO_FOLLOW_UP = "To follow up"

# Urgency level by invoice status. Each level is also the 1-based index of its action above.
URGENCY_LEVELS = {"paid": 1, "other": 2, "blank": 3, "pending": 4}
URGENCY = f"""CASE
    WHEN status_id = {PENDING} THEN {URGENCY_LEVELS["pending"]}
    WHEN status_id IS NULL THEN {URGENCY_LEVELS["blank"]}
    WHEN status_id = {PAID} THEN {URGENCY_LEVELS["paid"]}
    ELSE {URGENCY_LEVELS["other"]}
END"""
# 0/1 indicator expressions, summed to count an order's invoices at each urgency level.
URGENCY_COUNTS = {
    f"{name}_count": f"IF({URGENCY} = {level}, 1, 0)"
    for name, level in URGENCY_LEVELS.items()
}


@rule(takes="int")
def action_for(urgency: str) -> str:
    """Map an order's maximum urgency (null if it has no invoices) to its action."""
    actions = f"'{OK}', '{UNKNOWN}', '{TO_VERIFY}', '{TO_FOLLOW_UP}'"
    return f"coalesce(elt({urgency}, {actions}), '{UNKNOWN}')"


def get_order_urgency(ledger: Ledger) -> DataFrame:
    """Return the maximum `urgency` for each `order_id` that has invoices."""
    return aggregate_invoices_per_order(ledger, urgency=("max", URGENCY))


def count_invoices_by_urgency(ledger: Ledger) -> DataFrame:
    """Count invoices by urgency for each `order_id`. Unlike a max, counts support retractions."""
    return aggregate_invoices_per_order(
        ledger, **{name: ("sum", expr) for name, expr in URGENCY_COUNTS.items()}
    )


def orders_with_action(ledger: Ledger) -> DataFrame:
    """Return all orders with an added `action` column."""
    return (
        ledger.orders.join(get_order_urgency(ledger), "order_id", "left")
        .withColumn("action", action_for("urgency"))
        .drop("urgency")
    )
