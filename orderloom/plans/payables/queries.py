"""Entry points that run the accounts-payable jobs on the ledger in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.payables import estimates, matching, pending
from orderloom.sources.tables import read_ledger, read_table

CLOSING_DATE = date(2023, 3, 31)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's header total with its line, invoiced and paid totals."""
    return matching.order_reconciliation(read_ledger(spark, data_dir))


def line_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled, underbilled or overbilled order lines, aggregating instalments."""
    return matching.find_mismatched_lines(read_ledger(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices from the same supplier, which risk being paid twice."""
    return matching.duplicate_invoices(read_ledger(spark, data_dir))


def ambiguous_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique names and references, which are unsafe to use as lookup keys."""
    return matching.find_ambiguous_keys(read_ledger(spark, data_dir))


def pending_invoice_aging(
    spark: SparkSession, data_dir: str, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Group each supplier's pending invoices into aging buckets as of `closing_date`."""
    return pending.compute_invoice_aging(read_ledger(spark, data_dir), closing_date)


def hold_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending invoices by hold reason, with amounts and order and supplier counts."""
    return pending.summarize_hold_reasons(read_ledger(spark, data_dir))


def supplier_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's orders by action and find its oldest order that needs follow-up."""
    return pending.summarize_supplier_actions(read_ledger(spark, data_dir))


def pending_balance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day pending invoice count and amount for each day in the change log."""
    changes = read_table(spark, data_dir, "invoice_changes")
    return pending.compute_daily_pending_balance(
        read_ledger(spark, data_dir).invoices, changes
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct suppliers, orders and references billed per month and overall."""
    return estimates.estimate_monthly_distinct_counts(read_ledger(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each supplier's invoice amounts."""
    return estimates.estimate_invoice_quantiles(read_ledger(spark, data_dir))
