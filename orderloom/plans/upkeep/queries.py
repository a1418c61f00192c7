"""Maintenance jobs that run on a scratch copy of the ledger and never modify the data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.totals import money_total
from orderloom.model import (
    INVOICES,
    LEDGER_TABLES,
    ORDERS,
    REPORTING_PERIOD,
    SUPPLIERS,
    Table,
)
from orderloom.operators.joins import union_all
from orderloom.plans.integrity.audit import audit_ledger
from orderloom.plans.migration.runner import migrate_append
from orderloom.plans.reports.orders import order_summary
from orderloom.plans.upkeep import (
    exports,
    feed,
    invoices,
    summaries,
    upserts,
    withdrawal,
)
from orderloom.sources.store import Store, Transaction
from orderloom.sources.stored_ledger import record_last_key, copy_to_scratch_store
from orderloom.sources.tables import read_ledger, read_staging, read_table


def _run_upsert(
    store: Store,
    data_dir: str,
    table: Table,
    upsert_fn: Callable[[Transaction, DataFrame], DataFrame],
) -> DataFrame:
    with store.begin() as transaction:
        outcomes = upsert_fn(
            transaction, read_table(store.spark, data_dir, "order_feed")
        )
    return (
        store.read(table.name)
        .join(outcomes, table.key, "left")
        .fillna({"outcome": "unchanged"})
    )


def purge_orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invoices with no order line and return the remaining invoices."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), [INVOICES])
    with store.begin() as transaction:
        invoices.purge_orphans(transaction)
    return store.read(INVOICES.name)


def merge_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log's inserts, updates and deletes, and return the resulting invoices."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), [INVOICES])
    with store.begin() as transaction:
        invoices.merge_changes(
            transaction, read_table(spark, data_dir, "invoice_changes")
        )
    return invoices.with_last_change(store.snapshot())


def upsert_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest supplier details and return every supplier with its outcome."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), [SUPPLIERS])
    return _run_upsert(store, data_dir, SUPPLIERS, upserts.upsert_suppliers)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest order headers and return every order with its outcome."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), [SUPPLIERS, ORDERS])
    return _run_upsert(store, data_dir, ORDERS, upserts.upsert_orders)


def refresh_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order summary, refresh it from the change log, and return the changed rows."""
    ledger = read_ledger(spark, data_dir)
    store = Store.scratch(spark, "summary")
    store.publish(
        {
            INVOICES.name: ledger.invoices,
            summaries.SUMMARY_TABLE: order_summary(ledger, ordered=False),
        }
    )
    changes = read_table(spark, data_dir, "invoice_changes")
    with store.begin() as transaction:
        return summaries.refresh_order_summary(transaction, ledger, changes)


def export_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders by month, re-export the reporting period, and summarize each partition."""
    orders = read_ledger(spark, data_dir).orders
    target = Store.scratch(spark, "export")
    exports.export_by_month(orders, target, export_no=1)
    exports.export_by_month(orders, target, export_no=2, period=REPORTING_PERIOD)
    return (
        target.read(exports.EXPORT_TABLE)
        .groupBy("order_month", "export_no")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT supplier_id) AS supplier_count"),
            money_total("order_total_amount").alias("order_total"),
        )
    )


def load_feed_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into the ledger and return each order with its line and invoice totals."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES)
    load_id = "order_feed"
    feed.load_feed(read_table(spark, data_dir, "order_feed"), store, load_id)
    return feed.summarize_order_load(store.snapshot(), load_id)


def audit_stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice changes and return each constraint with the rows that violate it."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES)
    with store.begin() as transaction:
        invoices.merge_changes(
            transaction, read_table(spark, data_dir, "invoice_changes")
        )
    return audit_ledger(store.snapshot().ledger())


def withdraw_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and key statistics after each step: CDC merge, load, rollback and reload."""
    store = copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES)
    staging = read_staging(spark, data_dir)

    def merge_and_record_keys() -> None:
        with store.begin() as transaction:
            invoices.merge_changes(
                transaction, read_table(spark, data_dir, "invoice_changes")
            )
            for table in LEDGER_TABLES:
                record_last_key(transaction, table)

    steps = (
        merge_and_record_keys,
        lambda: migrate_append(staging, store, "first", reuse_keys=False),
        lambda: withdrawal.withdraw(store, "first"),
        lambda: migrate_append(staging, store, "second", reuse_keys=False),
    )
    step_summaries = []
    for step_no, step in enumerate(steps, start=1):
        step()
        key_summary = withdrawal.summarize_keys(store.snapshot())
        step_summaries.append(key_summary.selectExpr(f"{step_no} AS step_no", "*"))
    return union_all(step_summaries)
