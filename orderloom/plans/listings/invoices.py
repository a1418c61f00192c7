"""Listing queries for the ledger's invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import money_text
from orderloom.functions.dates import period_text
from orderloom.functions.statuses import status_name
from orderloom.functions.text import reference_key
from orderloom.functions.totals import money_or_zero, money_total
from orderloom.model import ORDER_STATUSES, PENDING
from orderloom.operators.joins import lookup
from orderloom.plans.reports.actions import count_invoices_by_urgency
from orderloom.plans.reports.invoices import (
    aggregate_invoices_per_order,
    join_invoices_to_orders,
    roll_up_invoices,
)
from orderloom.sources.stored_ledger import build_status_lookup
from orderloom.sources.tables import read_ledger

# Sentinel value entered when the actual amount was unknown.
PLACEHOLDER_AMOUNT = "99999999.99"


def invoices_of_status(
    spark: SparkSession, data_dir: str, status: str = "Paid"
) -> DataFrame:
    """Return invoices with the given status name, resolved through the lookup table."""
    status_df = build_status_lookup(spark, "invoice_status").filter(
        F.col("status_name") == status
    )
    invoices = read_ledger(spark, data_dir).invoices
    return invoices.filter(F.col("status_id") == status_df.select("status_id").scalar())


def invoices_to_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending invoices with a non-zero amount."""
    invoices = read_ledger(spark, data_dir).invoices
    return invoices.filter(f"status_id = {PENDING} AND invoice_amount <> 0")


def incomplete_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with a null line id, or with a reference but a null status or amount."""
    return read_ledger(spark, data_dir).invoices.filter(
        """order_line_id IS NULL
        OR invoice_reference IS NOT NULL AND (status_id IS NULL OR invoice_amount IS NULL)"""
    )


def invoice_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice as `placeholder`, `credit note` or `bill`; null if it has no amount."""
    return read_ledger(spark, data_dir).invoices.selectExpr(
        "invoice_id",
        f"""CASE WHEN invoice_amount = {PLACEHOLDER_AMOUNT} THEN 'placeholder'
                 WHEN invoice_amount < 0 THEN 'credit note'
                 WHEN invoice_amount >= 0 THEN 'bill' END AS kind""",
    )


def booked_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's contribution to report totals, treating a null amount as zero."""
    invoices = read_ledger(spark, data_dir).invoices
    return invoices.select(
        "invoice_id", money_or_zero("invoice_amount").alias("booked_amount")
    )


def printed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each invoice's amount as it appears in reports."""
    invoices = read_ledger(spark, data_dir).invoices
    return invoices.select(
        "invoice_id", money_text("invoice_amount").alias("printed_amount")
    )


def invoice_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's reference, normalized for duplicate detection."""
    invoices = read_ledger(spark, data_dir).invoices
    return invoices.select(
        "invoice_id", reference_key("invoice_reference").alias("match_key")
    )


def invoice_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its line, order and supplier, with nulls where there is no match."""
    ledger = read_ledger(spark, data_dir)
    joined = join_invoices_to_orders(ledger).join(
        ledger.suppliers, "supplier_id", "left"
    )
    return joined.select("invoice_id", "order_line_ref", "order_ref", "supplier_name")


def invoices_on_cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that reference a cancelled order line."""
    ledger = read_ledger(spark, data_dir)
    cancelled = ledger.lines.filter(
        status_name("status_id", ORDER_STATUSES) == "Cancelled"
    )
    return ledger.invoices.join(cancelled, "order_line_id", "semi").select(
        ledger.invoices.columns
    )


def lines_with_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their invoices."""
    ledger = read_ledger(spark, data_dir)
    # Use an inner join plus an anti join to handle skew: a left outer join cannot split the
    # partition of a line with very many invoices.
    billed = ledger.lines.drop("status_id").join(ledger.invoices, "order_line_id")
    billed_ids = ledger.invoices.select("order_line_id").distinct()
    unbilled = ledger.lines.join(billed_ids, "order_line_id", "anti")
    return billed.unionByName(unbilled, allowMissingColumns=True).select(
        "order_line_id", "order_line_amount", "invoice_id", "invoice_amount"
    )


def billed_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice total per line, or zero if all of its invoice amounts are null."""
    by_line = _read_matched_invoices(spark, data_dir).groupBy("order_line_id")
    return by_line.agg(money_total("invoice_amount").alias("billed_amount"))


def references_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each line's invoice references in date order, delimited by `|`."""
    aggregated = roll_up_invoices(
        _read_matched_invoices(spark, data_dir), "order_line_id"
    )
    return aggregated.select("order_line_id", "invoice_references_concat")


def first_invoice_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum invoice reference across each order's lines."""
    ledger = read_ledger(spark, data_dir)
    return aggregate_invoices_per_order(
        ledger, first_reference=("min", "invoice_reference")
    )


def invoice_statuses_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's invoices by status: paid, other, null and pending."""
    return count_invoices_by_urgency(read_ledger(spark, data_dir))


def billed_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice total per month."""
    invoices = read_ledger(spark, data_dir).invoices
    by_period = invoices.groupBy(period_text("invoice_date").alias("invoice_period"))
    return by_period.agg(money_total("invoice_amount").alias("billed_amount"))


def invoice_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices, non-null dates and non-null amounts per status."""
    by_status = read_ledger(spark, data_dir).invoices.groupBy("status_id")
    return by_status.agg(
        F.expr("count(*) AS invoice_count"),
        F.expr("count(invoice_date) AS with_date"),
        F.expr("count(invoice_amount) AS with_amount"),
    )


def _read_matched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoices whose order line exists. Unmatched invoices would form an unbounded group."""
    ledger = read_ledger(spark, data_dir)
    return lookup(ledger.invoices, ledger.lines, ["order_line_id"], "semi")
