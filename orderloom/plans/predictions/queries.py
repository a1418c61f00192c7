"""Entry points that train and apply the models on the ledger in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.predictions import amounts, forecast, invoices, segments
from orderloom.sources.tables import read_ledger

# Orders and invoices dated before these cutoffs are used for training.
ORDER_CUTOFF = date(2022, 9, 1)
INVOICE_CUTOFF = date(2022, 10, 1)


def predict_invoice_pending(
    spark: SparkSession, data_dir: str, cutoff: date = INVOICE_CUTOFF
) -> DataFrame:
    """Predict the probability that recent invoices, and those without a status, are pending."""
    return invoices.pending_scores(read_ledger(spark, data_dir), cutoff)


def predict_invoice_lag(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Predict the days from each recent order to its first invoice, for cash planning."""
    return invoices.lag_predictions(read_ledger(spark, data_dir), cutoff)


def estimate_line_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Estimate recent line amounts from their descriptions to help catch data entry errors."""
    return amounts.line_estimates(read_ledger(spark, data_dir), cutoff)


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into five segments by order frequency, order size and pending rate."""
    return segments.supplier_segments(read_ledger(spark, data_dir))


def supplier_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each supplier's monthly spend for the next quarter."""
    return forecast.forecast_spend(read_ledger(spark, data_dir).orders)


def supplier_spend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the held-out last quarter against actuals and a naive baseline."""
    return forecast.backtest_forecast(read_ledger(spark, data_dir).orders)
