"""Entry points that run the reports on the ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import MONEY_TOTAL
from orderloom.plans.reports import actions, invoices, orders, publishing, suppliers
from orderloom.sources.store import Store
from orderloom.sources.tables import read_ledger

# The amount column used to reconcile each view.
_CONTROL_TOTAL_COLUMNS = {
    "invoice_details": "invoice_amount",
    "order_invoice_rollup": "invoice_amount",
    "order_full_details": "order_total_amount_nbr",
    "order_summary": "order_total_amount_nbr",
    "second_highest_order": None,
    "supplier_order_summary": "order_total_amount",
}


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's period, supplier, totals, status and follow-up action, newest first."""
    return orders.order_summary(read_ledger(spark, data_dir))


def order_full_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with raw and formatted values, invoice rollup and action, newest first."""
    return orders.order_full_details(read_ledger(spark, data_dir))


def second_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders ranked second by formatted total, compared lexicographically."""
    return orders.second_highest_order(read_ledger(spark, data_dir))


def nth_highest_by_amount(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the orders at rank n by numeric total (second highest by default)."""
    return orders.get_nth_highest_orders(
        read_ledger(spark, data_dir), n, rank_by="amount"
    )


def supplier_order_summary(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Return each supplier's contact details, order count and total for the reporting period.

    Phone numbers with an invalid length do not fail the report. They are written to the
    `supplier_phone_faults` table in `target` (a scratch store by default) and are also returned
    by the query of the same name.
    """
    ledger = read_ledger(spark, data_dir)
    target = target or Store.scratch(spark, "phone-faults")
    target.publish({publishing.PHONE_FAULTS_TABLE: suppliers.phone_faults(ledger)})
    return suppliers.supplier_order_summary(ledger)


def supplier_phone_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid-length phone numbers nulled in the supplier summary, with error codes."""
    return suppliers.phone_faults(read_ledger(spark, data_dir))


def format_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format both phone numbers of each supplier for display, flagging invalid lengths."""
    return suppliers.format_supplier_phones(
        read_ledger(spark, data_dir).suppliers
    ).drop("phone")


def invoice_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices with their status name, line reference and order."""
    return invoices.invoice_details(read_ledger(spark, data_dir))


def order_invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice total and date-ordered invoice references for each order reference."""
    return invoices.order_invoice_rollup(read_ledger(spark, data_dir))


def invoice_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's action: whether its invoices are paid or need follow-up or verifying."""
    return actions.orders_with_action(read_ledger(spark, data_dir)).select(
        "order_id", "action"
    )


def named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports as SQL views and query each by name for its control totals."""
    publishing.publish_views(read_ledger(spark, data_dir))
    control_total_queries = [f"""SELECT '{view}' AS view_name, count(*) AS row_count,
                   CAST({f"coalesce(sum({column}), 0)" if column else "NULL"} AS {MONEY_TOTAL})
                       AS amount_total
            FROM {view}""" for view, column in _CONTROL_TOTAL_COLUMNS.items()]
    return spark.sql(" UNION ALL ".join(control_total_queries))


def sql_lookup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by status and by the `invoice_action(order_id)` SQL function."""
    ledger = read_ledger(spark, data_dir)
    publishing.register_invoice_action(ledger)
    return spark.sql(
        f"""
        WITH per_order AS (
            SELECT order_id, status_id, count(*) AS lines, sum(order_line_amount) AS amount
            FROM {{lines}}
            GROUP BY order_id, status_id
        ), screened AS (
            SELECT *, invoice_action(order_id) AS action FROM per_order
        )
        SELECT status_id, action, sum(lines) AS line_count, count(*) AS order_count,
               CAST(sum(amount) AS {MONEY_TOTAL}) AS line_amount
        FROM screened
        GROUP BY status_id, action
        """,
        lines=ledger.lines,
    )
