"""Incrementally update each order's follow-up action as invoice changes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.model import CHANGE_ORDER, IS_DELETE
from orderloom.operators.joins import get_latest_per_key, filter_newer_rows, semi_join
from orderloom.plans.reports.actions import (
    URGENCY_LEVELS,
    URGENCY_COUNTS,
    action_for,
    count_invoices_by_urgency,
)
from orderloom.sources.scratch import measured
from orderloom.sources.store import Store, Transaction
from orderloom.sources.tables import Ledger
from orderloom.streaming.sink import start_job

ACTIONS = "order_actions"
APPLIED_CHANGES = "applied_changes"

_INVOICE_KEY = ["invoice_id"]


def start_actions_stream(
    changes: DataFrame, ledger: Ledger, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Start the `order_actions` stream. The ledger is static; only `changes` update invoices."""
    if ACTIONS not in target.snapshot():
        initialize_actions(ledger, target)
    projected = changes.select(
        "invoice_id", *CHANGE_ORDER, "op", "status_id", "order_line_id"
    )
    apply_batch = partial(apply_changes, ledger=ledger)
    return start_job("actions", projected, target, apply_batch, interval=interval)


def initialize_actions(ledger: Ledger, target: Store) -> None:
    """Write the initial `order_actions` table, before any changes are applied."""
    counts = ledger.orders.select("order_id").join(
        count_invoices_by_urgency(ledger), "order_id", "left"
    )
    target.publish({ACTIONS: _with_action(counts.fillna(0))})


def apply_changes(transaction: Transaction, changes: DataFrame, ledger: Ledger) -> None:
    """Subtract each changed invoice from its previous order's counts and add it to its new order's.

    An order's other invoices are never recounted. The batch's keys are pushed down into the scan
    of every large table, which avoids shuffling those tables and skips unrelated files.
    """
    applied = transaction.read_matching(APPLIED_CHANGES, changes, _INVOICE_KEY)
    latest = get_latest_per_key(changes, _INVOICE_KEY, CHANGE_ORDER)
    updates = transaction.upsert(
        APPLIED_CHANGES,
        filter_newer_rows(latest, applied, _INVOICE_KEY, CHANGE_ORDER),
        _INVOICE_KEY,
    )
    with (
        measured(
            _compute_line_deltas(updates, applied, ledger.invoices)
        ) as line_deltas,
        measured(_compute_order_deltas(line_deltas, ledger.lines)) as order_deltas,
    ):
        current = transaction.read_matching(ACTIONS, order_deltas, ["order_id"])
        joined = current.join(
            order_deltas.selectExpr("order_id", "struct(*) AS move"), "order_id"
        )
        counts = joined.selectExpr(
            "order_id", *(f"{name} + move.{name} AS {name}" for name in URGENCY_COUNTS)
        )
        transaction.upsert(ACTIONS, _with_action(counts), ["order_id"])


def _compute_line_deltas(
    updates: DataFrame, applied: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute count deltas per order line: +1 for an invoice's new state, -1 for its previous one.

    The previous state is the last applied change, or the ledger row if there is none.
    """
    previous = applied.join(updates, _INVOICE_KEY, "semi")
    originals = semi_join(invoices, updates, "invoice_id").join(
        previous, _INVOICE_KEY, "anti"
    )
    deltas = (
        _to_signed_counts(updates.filter(f"NOT {IS_DELETE}"), +1)
        .union(_to_signed_counts(previous.filter(f"NOT {IS_DELETE}"), -1))
        .union(_to_signed_counts(originals, -1))
    )
    return _sum_counts(deltas, "order_line_id")


def _compute_order_deltas(line_deltas: DataFrame, lines: DataFrame) -> DataFrame:
    affected_lines = semi_join(lines, line_deltas, "order_line_id")
    return _sum_counts(affected_lines.join(line_deltas, "order_line_id"), "order_id")


def _to_signed_counts(invoices: DataFrame, sign: int) -> DataFrame:
    return invoices.selectExpr(
        "order_line_id",
        *(f"{sign} * {expr} AS {name}" for name, expr in URGENCY_COUNTS.items()),
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in URGENCY_COUNTS)
    )


def _with_action(counts: DataFrame) -> DataFrame:
    levels_sql = ", ".join(
        f"IF({name}_count > 0, {level}, NULL)" for name, level in URGENCY_LEVELS.items()
    )
    return counts.select(
        "*",
        action_for(f"greatest({levels_sql})").alias("action"),
        F.expr(" + ".join(URGENCY_COUNTS)).alias("invoice_count"),
    )
