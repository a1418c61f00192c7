"""Approximate billing statistics from mergeable sketches with bounded size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import period_text
from orderloom.plans.reports.invoices import join_invoices_to_orders
from orderloom.sources.tables import Ledger

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of each supplier's quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_COLUMNS = {
    "reference_estimate": "invoice_reference",
    "order_estimate": "order_id",
    "supplier_estimate": "supplier_id",
}


def estimate_monthly_distinct_counts(ledger: Ledger) -> DataFrame:
    """Estimate the distinct references, orders and suppliers billed per month and overall (`ALL`).

    The overall row merges the monthly sketches, so the invoices are joined and sketched once.
    """
    # Hash first so that an empty reference is counted; the sketch skips empty strings.
    sketches = (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K}) AS {name}"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    monthly = (
        join_invoices_to_orders(ledger)
        .filter("invoice_date IS NOT NULL")
        .groupBy(F.trunc("invoice_date", "month").alias("month"))
        .agg(F.expr("count(*) AS invoices"), *map(F.expr, sketches))
    )
    return (
        monthly.withColumn(
            "invoice_period", F.explode(F.array(period_text("month"), F.lit("ALL")))
        )
        .unionByName(_build_empty_total_row(monthly), allowMissingColumns=True)
        .groupBy("invoice_period")
        .agg(
            F.expr("coalesce(sum(invoices), 0) AS invoice_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def _build_empty_total_row(monthly: DataFrame) -> DataFrame:
    """Build a placeholder row so that `ALL` is reported even when no invoice has a date."""
    return monthly.sparkSession.sql("SELECT 'ALL' AS invoice_period")


def estimate_invoice_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each supplier's invoice amounts."""
    quantiles = (
        f"percentile_approx(invoice_amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        join_invoices_to_orders(ledger, "inner")
        .filter("invoice_amount IS NOT NULL")
        .groupBy("supplier_id")
        .agg(F.expr("count(*) AS invoice_count"), F.expr(f"{quantiles} AS p"))
        .selectExpr(
            "supplier_id", "invoice_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
