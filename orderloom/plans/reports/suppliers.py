"""Per-supplier order summary and phone number validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import display_phone
from orderloom.functions.totals import money_total
from orderloom.model import PHONE_ERROR_CODE, REPORTING_PERIOD, Period
from orderloom.sources.tables import Ledger


def filter_orders_by_period(orders: DataFrame, period: Period) -> DataFrame:
    """Filter orders to a period, using a predicate that is pushed down to the Parquet scan."""
    return orders.filter(
        f"order_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
    )


def supplier_order_summary(
    ledger: Ledger, period: Period = REPORTING_PERIOD, strict: bool = False
) -> DataFrame:
    """Return contact details, order count and total for each supplier with orders in the period.

    An order whose reference has no digits has no order number, so it is included in the total
    but not the count. Phone numbers with an invalid length become null and are listed by
    `phone_faults`; with `strict`, they raise an error instead.
    """

    def format_phone(phone_col: str) -> Column:
        error_sql = f"raise_error('{PHONE_ERROR_CODE}: phone of a wrong length: ' || {phone_col})"
        fallback = F.expr(
            f"IF({phone_col} <> '', {error_sql}, NULL)" if strict else "NULL"
        )
        return F.coalesce(display_phone(phone_col), fallback).alias(phone_col)

    totals = (
        filter_orders_by_period(ledger.orders, period)
        .groupBy("supplier_id")
        .agg(
            F.expr("count_if(order_ref RLIKE '[0-9]') AS total_orders"),
            money_total("order_total_amount").alias("order_total_amount"),
        )
    )
    return ledger.suppliers.join(totals, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "supp_contact_name",
        format_phone("supp_contact_1"),
        format_phone("supp_contact_2"),
        "total_orders",
        "order_total_amount",
    )


def format_supplier_phones(suppliers: DataFrame) -> DataFrame:
    """Unpivot and format supplier phone numbers, with outcome `ok`, `missing` or `bad_length`."""
    phones = suppliers.selectExpr(
        "supplier_id",
        "stack(2, 1, supp_contact_1, 2, supp_contact_2) AS (contact_no, phone)",
    )
    return phones.withColumn("formatted", display_phone("phone")).selectExpr(
        "*",
        """CASE WHEN formatted IS NOT NULL THEN 'ok'
                WHEN phone <> '' THEN 'bad_length'
                ELSE 'missing' END AS outcome""",
    )


def phone_faults(ledger: Ledger, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the invalid phone numbers nulled by `supplier_order_summary`, with error codes."""
    active_ids = (
        filter_orders_by_period(ledger.orders, period).select("supplier_id").distinct()
    )
    return (
        format_supplier_phones(ledger.suppliers)
        .filter("outcome = 'bad_length'")
        .join(active_ids, "supplier_id", "left_semi")
        .selectExpr(
            "supplier_id", "contact_no", "phone", f"{PHONE_ERROR_CODE} AS error_code"
        )
    )
