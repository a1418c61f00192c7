"""Entry points that run the spend analyses on the ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.spend import analysis
from orderloom.sources.tables import read_ledger


def monthly_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per supplier, with year-to-date total and month-over-month change."""
    return analysis.compute_monthly_spend(read_ledger(spark, data_dir).orders)


def supplier_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by total spend in the reporting period, with cumulative shares."""
    return analysis.rank_suppliers_by_spend(read_ledger(spark, data_dir).orders)


def top_orders_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top two orders by total, including ties."""
    return analysis.get_top_orders(read_ledger(spark, data_dir))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders far above their supplier's median total, e.g. from a missing decimal point."""
    return analysis.find_amount_outliers(read_ledger(spark, data_dir).orders)
