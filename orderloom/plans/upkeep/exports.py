"""Export orders partitioned by month so that a period can be re-exported independently."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from orderloom.model import ORDERS, Period
from orderloom.plans.reports.suppliers import filter_orders_by_period
from orderloom.sources.store import Store

EXPORT_TABLE = "orders_by_month"


def export_by_month(
    orders: DataFrame, target: Store, export_no: int, period: Period | None = None
) -> None:
    """Overwrite all `orders_by_month` partitions, or those in `period`, adding `export_no` to rows.

    Partitions are replaced in a single commit, and any that no longer have orders are removed.
    Partitions outside the period are left unchanged.
    """
    if period:
        if period.start.day != 1 or (period.end + timedelta(days=1)).day != 1:
            raise ValueError(
                f"Months are replaced whole, so {period} would lose orders"
            )
        orders = filter_orders_by_period(orders, period)
    export_rows = orders.selectExpr(
        *ORDERS.columns,
        f"{export_no} AS export_no",
        "trunc(order_date, 'month') AS order_month",
    )

    def should_overwrite(month: str) -> bool:
        return period is None or period.start <= date.fromisoformat(month) <= period.end

    with target.begin() as transaction:
        transaction.replace_partitions(
            EXPORT_TABLE, export_rows, "order_month", should_overwrite
        )
