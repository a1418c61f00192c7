"""Monthly supplier spend, supplier rankings, top orders and order amount outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import period_text
from orderloom.functions.totals import money_or_zero, money_total
from orderloom.model import REPORTING_PERIOD, Period
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import lower_medians, rank_by_amount, top_ranks
from orderloom.plans.reports.suppliers import filter_orders_by_period
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Ledger


def aggregate_by_supplier_month(orders: DataFrame) -> DataFrame:
    """Return the order count and total per supplier and month, omitting months with no orders."""
    return orders.groupBy(
        "supplier_id", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.expr("count(*) AS order_count"),
        money_total("order_total_amount").alias("order_total"),
    )


def compute_monthly_spend(orders: DataFrame) -> DataFrame:
    """Compute monthly spend per supplier, with year-to-date total and month-over-month change.

    The change is relative to the previous calendar month. Windows run over monthly totals, so
    each partition has one row per month even for very large suppliers.
    """
    month_window = "OVER (PARTITION BY supplier_id ORDER BY order_month)"
    ytd_window = (
        "OVER (PARTITION BY supplier_id, year(order_month) ORDER BY order_month)"
    )
    prev_month_total = f"""IF(
        lag(order_month) {month_window} = add_months(order_month, -1), lag(order_total) {month_window}, 0
    )"""
    return (
        aggregate_by_supplier_month(orders)
        .withColumn(
            "change_on_month", money_or_zero(f"order_total - {prev_month_total}")
        )
        .select(
            "supplier_id",
            "order_month",
            period_text("order_month").alias("order_period"),
            "order_count",
            "order_total",
            money_or_zero(f"sum(order_total) {ytd_window}").alias("year_to_date"),
            "change_on_month",
        )
    )


def rank_suppliers_by_spend(
    orders: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank suppliers by total spend in the period, with the cumulative share of spend."""
    per_supplier = (
        filter_orders_by_period(orders, period)
        .groupBy("supplier_id")
        .agg(money_total("order_total_amount").alias("order_total"))
    )
    totals = materialize(per_supplier, "supplier-totals")
    grand_total, max_abs = totals.selectExpr(
        "sum(order_total)", "max(abs(order_total))"
    ).first()
    return rank_by_amount(
        totals, "order_total", max_cents=int((max_abs or 0) * 100)
    ).select(
        "supplier_id",
        "order_total",
        F.expr("rank AS spend_rank"),
        money_or_zero("cumulative").alias("cumulative_total"),
        F.expr(
            f"try_divide(CAST(cumulative AS double), {grand_total or 0}D) AS cumulative_share"
        ),
    )


def get_top_orders(ledger: Ledger, n: int = 2) -> DataFrame:
    """Return each supplier's top n orders by total, including ties."""
    ranked = top_ranks(
        ledger.orders, ["supplier_id"], "order_total_amount", n, "amount_rank"
    )
    return ranked.join(ledger.suppliers, "supplier_id", "left").select(
        "order_id",
        "supplier_id",
        "supplier_name",
        "amount_rank",
        "order_ref",
        "order_date",
        "order_total_amount",
    )


def find_amount_outliers(
    orders: DataFrame, factor: int = 50, min_orders: int = 5
) -> DataFrame:
    """Return orders exceeding `factor` times the median of their supplier's positive totals."""
    positive_orders = orders.filter("order_total_amount > 0")
    medians = lower_medians(positive_orders, ["supplier_id"], "order_total_amount")
    return (
        lookup(
            positive_orders,
            medians.filter(f"size >= {min_orders}"),
            ["supplier_id"],
            "inner",
        )
        .filter(f"order_total_amount > {factor} * median")
        .selectExpr(
            "order_id",
            "supplier_id",
            "order_total_amount",
            "median AS median_amount",
            "size AS peer_count",
        )
    )
