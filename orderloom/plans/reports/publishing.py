"""Publish reports as stored tables, SQL views and a SQL function."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderloom.model import LEDGER_TABLES, REPORTING_PERIOD, Period
from orderloom.plans.reports import invoices, orders, suppliers
from orderloom.plans.reports.actions import action_for, get_order_urgency
from orderloom.session import run_concurrently
from orderloom.sources.store import Transaction
from orderloom.sources.tables import Ledger

PHONE_FAULTS_TABLE = "supplier_phone_faults"


def build_report_views(
    ledger: Ledger, period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    """Return the six report DataFrames, keyed by view name."""
    return {
        "invoice_details": invoices.invoice_details(ledger),
        "order_invoice_rollup": invoices.order_invoice_rollup(ledger),
        "order_full_details": orders.order_full_details(ledger),
        "order_summary": orders.order_summary(ledger),
        "second_highest_order": orders.second_highest_order(ledger, probe=False),
        "supplier_order_summary": suppliers.supplier_order_summary(ledger, period),
    }


def publish_views(ledger: Ledger, period: Period = REPORTING_PERIOD) -> None:
    """Create or replace a temporary view for each of the six reports. No data is copied."""
    for name, report in build_report_views(ledger, period).items():
        report.createOrReplaceTempView(name)


def register_invoice_action(ledger: Ledger) -> None:
    """Register `invoice_action(order_id)` as a temporary SQL function.

    Spark decorrelates the calls into a single join instead of running a subquery per row.
    """
    urgency = get_order_urgency(ledger)
    urgency.createOrReplaceTempView("order_invoice_urgency")
    max_urgency_sql = (
        "(SELECT max(urgency) FROM order_invoice_urgency WHERE order_id = wanted_id)"
    )
    urgency.sparkSession.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION invoice_action(wanted_id bigint) "
        f"RETURNS string READS SQL DATA RETURN {action_for.sql(max_urgency_sql)}"
    )


def write_reports(transaction: Transaction, period: Period = REPORTING_PERIOD) -> None:
    """Write the three business reports and the invalid phone numbers from the stored ledger.

    Any later commit that changes the ledger drops these tables to prevent stale reads.
    """
    ledger = transaction.ledger()
    builders = {
        "order_summary": orders.order_summary,
        "second_highest_order": orders.second_highest_order,
        "supplier_order_summary": partial(
            suppliers.supplier_order_summary, period=period
        ),
        PHONE_FAULTS_TABLE: partial(suppliers.phone_faults, period=period),
    }

    def write_report(name: str) -> None:
        transaction.replace(
            name, builders[name](ledger), [table.name for table in LEDGER_TABLES]
        )

    run_concurrently(
        transaction.spark, [partial(write_report, name) for name in builders]
    )
