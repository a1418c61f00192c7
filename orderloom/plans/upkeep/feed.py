"""Load suppliers, orders, lines and invoices from the order feed into the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.totals import money_or_zero
from orderloom.model import INVOICES, LINES, ORDERS, SUPPLIERS, RAW_COLUMNS
from orderloom.operators.joins import union_all
from orderloom.plans.migration.runner import load_stage, get_stage_records
from orderloom.plans.upkeep.upserts import (
    get_rejected_entries_table_name,
    upsert_orders,
    upsert_suppliers,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot, Store
from orderloom.sources.stored_ledger import (
    LOADED_ENTRIES_TABLE,
    ORDER_OUTCOMES_TABLE,
    REJECTS_TABLE,
)


def load_feed(feed: DataFrame, target: Store, load_id: str) -> None:
    """Apply the feed to the target ledger in one commit, unless `load_id` was already loaded.

    Suppliers are upserted first, then orders. Lines and invoices are appended in `entry_id` order,
    as in a migration, with foreign keys resolved against both existing and new rows. Entries are
    deduplicated within and across loads, so a cumulative feed can be passed in full each time.
    """
    transaction = target.begin()
    if get_stage_records(transaction, load_id):
        return
    already_loaded = transaction.read_matching(
        LOADED_ENTRIES_TABLE, feed[["entry_id"]], ["entry_id"]
    )
    new_entries = materialize(
        feed.distinct().join(already_loaded, "entry_id", "anti"), "feed-entries"
    )
    transaction.append(LOADED_ENTRIES_TABLE, new_entries.select("entry_id"))

    upsert_suppliers(transaction, new_entries)
    outcomes = upsert_orders(transaction, new_entries)
    transaction.append(
        ORDER_OUTCOMES_TABLE, outcomes.withColumn("load_id", F.lit(load_id))
    )
    staging = new_entries.selectExpr("entry_id AS src_seq", *RAW_COLUMNS)
    for table in (LINES, INVOICES):
        load_stage(table, staging, transaction, load_id)
    transaction.commit()


def get_quarantined_entries(snapshot: Snapshot, load_id: str) -> DataFrame:
    """Return `entry_id`, `stage` and `reason` for all upsert rejects and this load's rejects."""
    upsert_rejects = [
        snapshot.read(get_rejected_entries_table_name(table))
        for table in (SUPPLIERS, ORDERS)
    ]
    load_rejects = snapshot.read(REJECTS_TABLE).filter(F.col("load_id") == load_id)
    reason_expr = "concat(column_name, ': ', rule) AS reason"
    load_rejects = load_rejects.selectExpr("src_seq AS entry_id", "stage", reason_expr)
    return union_all(
        df.select(load_rejects.columns) for df in [*upsert_rejects, load_rejects]
    )


def summarize_order_load(snapshot: Snapshot, load_id: str) -> DataFrame:
    """Return each stored order with its upsert outcome for a load, plus line and invoice totals."""
    ledger = snapshot.ledger()
    invoice_totals = ledger.invoices.groupBy("order_line_id").agg(
        F.expr("count(*) AS invoices"),
        F.expr("sum(invoice_amount) AS billed"),
        F.expr("max(invoice_id) AS max_invoice_id"),
    )
    order_totals = (
        ledger.lines.join(invoice_totals, "order_line_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(order_line_amount) AS ordered"),
            F.expr("sum(invoices) AS invoices"),
            F.expr("sum(billed) AS billed"),
            F.expr("max(order_line_id) AS max_line_id"),
            F.expr("max(max_invoice_id) AS max_invoice_id"),
        )
    )
    outcomes = snapshot.read(ORDER_OUTCOMES_TABLE).filter(F.col("load_id") == load_id)
    orders = ledger.orders.join(outcomes, "order_id", "left").join(
        order_totals, "order_id", "left"
    )
    return orders.select(
        "order_id",
        "order_ref",
        "supplier_id",
        "order_total_amount",
        F.expr("coalesce(outcome, 'unchanged') AS outcome"),
        F.expr("coalesce(lines, 0) AS line_count"),
        money_or_zero("ordered").alias("line_total"),
        F.expr("coalesce(invoices, 0) AS invoice_count"),
        money_or_zero("billed").alias("invoice_total"),
        "max_line_id",
        "max_invoice_id",
    )
