"""Monthly spend forecasts per supplier.

Most suppliers have intermittent orders, so a curve fitted to their monthly totals would
overfit. The total is modelled as

    supplier's monthly order rate  x  seasonal index of the month  x  mean order size

Each factor is estimated from the supplier's full order history. Sparse histories are shrunk
towards the estimates for all suppliers, but never by more than a factor of two.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.totals import money_or_zero
from orderloom.plans.spend.analysis import aggregate_by_supplier_month

# Prior weights of the global order rate and order size, as pseudo-counts of orders.
PRIOR_RATE_ORDERS = 1
PRIOR_SIZE_ORDERS = 2
# Prior variance, across suppliers, of sensitivity to the global seasonal index.
SEASONAL_VARIANCE = 0.1
# The largest order is an outlier if it exceeds the others' sum and this multiple of their mean.
OUTLIER_AMOUNT_RATIO = 30
# Months below this share of the typical order count, or beyond this gap, are considered inactive.
MIN_ACTIVE_MONTH_SHARE = 0.1
MAX_GAP_MONTHS = 12
# The 90th percentile of the standard normal distribution.
UPPER_BOUND_Z_SCORE = 1.2816

_MONTH_NO = "year(order_date) * 12 + month(order_date) - 1"


@dataclass(frozen=True)
class _SeasonalCalendar:
    """The range of active months and their seasonal index, normalized to a mean of 1."""

    months: range
    seasons: list[float]

    @classmethod
    def of(cls, orders: DataFrame, last_month: int | None = None) -> _SeasonalCalendar:
        counts = Counter(dict(orders.groupBy(F.expr(_MONTH_NO)).count().collect()))
        active_months = _find_active_months(counts)
        months = range(
            active_months[0],
            1 + (active_months[-1] if last_month is None or not counts else last_month),
        )
        if len(months) < 12:
            return cls(months, [1.0] * 12)
        smoothed_counts = [
            1 + fmean(counts[m] for m in months if m % 12 == season)
            for season in range(12)
        ]
        mean = fmean(smoothed_counts[month % 12] for month in months)
        return cls(months, [count / mean for count in smoothed_counts])

    @property
    def swing(self) -> float:
        """The sum of squared deviations of the seasonal index from its mean."""
        return sum((self.seasons[month % 12] - 1) ** 2 for month in self.months)


def forecast_spend(
    orders: DataFrame, horizon: int = 3, origin: date | None = None
) -> DataFrame:
    """Forecast each supplier's order count and spend for the `horizon` months after `origin`.

    If `origin` is given, orders in later months are excluded. Otherwise it defaults to the last
    active month, and orders dated outside the active period are still included.

    `forecast_total` is the expected total and `high_total` is its approximate 90th percentile.
    `one_off_total` reports a single outlier order, such as one with a missing decimal point. It is
    counted at the mean size of the supplier's other orders; recurring large orders are unchanged.
    """
    last_month = origin and origin.year * 12 + origin.month - 1
    history = orders.filter(f"{_MONTH_NO} <= {last_month}") if origin else orders
    calendar = _SeasonalCalendar.of(history, last_month)
    supplier_stats = _compute_supplier_stats(history, calendar)
    # Use geometric means over all orders to limit the influence of any single supplier.
    global_stats = supplier_stats.filter("size > 0").selectExpr("""struct(
            avg(orders) AS orders,
            exp(sum(orders * ln(size)) / sum(orders)) AS size,
            exp(sum(orders * ln(square / size / size)) / sum(orders)) AS spread
        )""")

    # Posterior mean of a Poisson rate, with a gamma prior centred on the clamped global rate.
    order_rate = f"""(orders + {PRIOR_RATE_ORDERS})
        / ({len(calendar.months)} * (1 + {PRIOR_RATE_ORDERS} / {_clamped_prior_sql("orders")}))"""
    order_size = f"""(orders * size + {PRIOR_SIZE_ORDERS} * {_clamped_prior_sql("size")})
        / (orders + {PRIOR_SIZE_ORDERS})"""
    horizon_structs = ", ".join(
        f"struct(make_date({month // 12}, {month % 12 + 1}, 1), {calendar.seasons[month % 12]}D)"
        for month in range(calendar.months.stop, calendar.months.stop + horizon)
    )
    supplier_months = (
        supplier_stats.withColumn("overall", global_stats.scalar())
        .selectExpr(
            "*", f"inline(array({horizon_structs})) AS (forecast_month, season)"
        )
        .selectExpr(
            "*",
            f"{order_rate} * (1 + seasonality * (season - 1)) AS expected",
            f"{order_size} usual",
        )
    )
    # Floor and inflate the variance: small samples understate it and leave the mean uncertain.
    variance = "expected * greatest(square, overall.spread * usual * usual)"
    variance += " * (1 + (1 + coalesce(overall.spread, 1)) / orders)"
    upper_bound = f"expected * usual + {UPPER_BOUND_Z_SCORE} * sqrt({variance})"
    return supplier_months.select(
        "supplier_id",
        "forecast_month",
        F.expr("round(expected, 4) AS expected_orders"),
        money_or_zero("expected * usual").alias("forecast_total"),
        money_or_zero(upper_bound).alias("high_total"),
        "one_off_total",
    )


def backtest_forecast(orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the last `horizon` active months and compare their forecast with actual spend.

    `naive_total`, the total from `horizon` months earlier, is the baseline.
    """
    year, month = divmod(max(_SeasonalCalendar.of(orders).months[-1] - horizon, 12), 12)
    forecast = forecast_spend(orders, horizon, origin=date(year, month + 1, 1))
    join_keys = ["supplier_id", "forecast_month"]
    totals = aggregate_by_supplier_month(orders).select(
        "supplier_id", "order_month", "order_total"
    )
    actual = totals.toDF(*join_keys, "actual")
    shifted = actual.withColumn(
        "forecast_month", F.add_months("forecast_month", horizon)
    )
    naive = shifted.withColumnRenamed("actual", "naive")
    return (
        forecast.join(actual, join_keys, "left")
        .join(naive, join_keys, "left")
        .select(
            *forecast.columns,
            money_or_zero("actual").alias("actual_total"),
            money_or_zero("naive").alias("naive_total"),
        )
    )


def _find_active_months(counts: Counter[int]) -> list[int]:
    """Split months with enough orders into runs at long gaps, and return the run with most orders."""
    sorted_counts = sorted(counts.values())
    upper_half_counts = (
        count
        for count, cumulative in zip(sorted_counts, accumulate(sorted_counts))
        if 2 * cumulative >= counts.total()
    )
    min_count = MIN_ACTIVE_MONTH_SHARE * next(upper_half_counts, 0)
    runs: list[list[int]] = []
    for month in sorted(month for month, count in counts.items() if count >= min_count):
        if not runs or month - runs[-1][-1] > MAX_GAP_MONTHS:
            runs.append([])
        runs[-1].append(month)
    return max(runs, key=lambda months: sum(map(counts.get, months)), default=[0])


def _compute_supplier_stats(
    orders: DataFrame, calendar: _SeasonalCalendar
) -> DataFrame:
    """Compute each supplier's order count, mean amount, mean squared amount and seasonality."""
    order_amounts = orders.selectExpr(
        "supplier_id", f"{_MONTH_NO} AS month_no", "order_total_amount AS amount"
    )
    monthly = order_amounts.groupBy("supplier_id", "month_no").agg(
        F.expr("count(*) AS orders"),
        F.expr("sum(amount) AS spent"),
        F.expr("sum(amount * amount) AS squares"),
        F.expr("max(amount) AS largest"),
    )
    active_filter = f"FILTER (WHERE month_no BETWEEN {calendar.months[0]} AND {calendar.months[-1]})"
    seasonal_lift = f"array({', '.join(f'{index - 1}D' for index in calendar.seasons)})[month_no % 12]"
    totals = monthly.groupBy("supplier_id").agg(
        *(F.sum(name).alias(name) for name in ("orders", "spent", "squares")),
        F.expr("max(largest) AS largest"),
        F.expr(f"sum(orders) {active_filter} / {len(calendar.months)} AS pace"),
        F.expr(f"sum(power(orders, 2)) {active_filter} AS pace_squares"),
        F.expr(
            f"try_divide(sum(orders * {seasonal_lift}) {active_filter}, {calendar.swing}D) AS slope"
        ),
    )
    other_spend = "(spent - largest)"
    is_outlier = f"{other_spend} > 0 AND largest > {other_spend} * greatest(1, {OUTLIER_AMOUNT_RATIO} / (orders - 1))"
    inlier_count = "(orders - IF(one_off_total IS NULL, 0, 1))"
    return totals.withColumn(
        "one_off_total", F.expr(f"IF({is_outlier}, largest, NULL)")
    ).selectExpr(
        "supplier_id",
        "orders",
        "one_off_total",
        f"double(spent - coalesce(one_off_total, 0)) / {inlier_count} AS size",
        f"double(squares - coalesce(one_off_total * one_off_total, 0)) / {inlier_count} AS square",
        f"{_seasonality_sql(calendar)} AS seasonality",
    )


def _seasonality_sql(calendar: _SeasonalCalendar) -> str:
    """Build SQL for a supplier's sensitivity to the seasonal index, from 0 (none) to 1 (full).

    This is the normalized slope of its monthly orders on the index, shrunk towards 1 for poor fits.
    """
    num_months = len(calendar.months)
    index_sum_squares = f"{calendar.swing}D"
    residual = f"greatest(pace_squares - {num_months} * pace * pace - slope * slope * {index_sum_squares}, 0)"
    signal = f"{SEASONAL_VARIANCE} * pace * pace * {index_sum_squares} * {max(num_months - 2, 1)}"
    sensitivity = (
        f"1 + try_divide({signal}, {signal} + {residual}) * (slope / pace - 1)"
    )
    return f"greatest(0, least(1, {sensitivity}))"


def _clamped_prior_sql(metric: str) -> str:
    """Build SQL that clamps the global `metric` to between half and double the supplier's value."""
    lower_bound = f"{metric} - abs({metric}) / 2"
    upper_bound = f"{metric} + abs({metric})"
    return f"greatest({lower_bound}, least({upper_bound}, coalesce(overall.{metric}, {metric})))"
