"""Listings of the ledger's suppliers, orders and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import is_email
from orderloom.functions.dates import period_text
from orderloom.functions.references import header_ref, order_number
from orderloom.functions.statuses import status_name
from orderloom.functions.text import title_case
from orderloom.functions.totals import money_total
from orderloom.model import LEDGER_TABLES, ORDER_STATUSES, REPORTING_PERIOD, Period
from orderloom.operators.joins import lookup_max, union_all
from orderloom.operators.ranking import rank_by_amount
from orderloom.plans.reports.orders import sort_by_date_desc
from orderloom.plans.reports.suppliers import filter_orders_by_period
from orderloom.sources.tables import read_ledger


def highest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum key of each table, from which the next load will continue."""
    ledger = read_ledger(spark, data_dir)
    return union_all(
        ledger[table].selectExpr(
            f"'{table.name}' AS table_name", f"max({table.key}) AS max_id"
        )
        for table in LEDGER_TABLES
    )


def supplier_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's name in title case."""
    suppliers = read_ledger(spark, data_dir).suppliers
    return suppliers.select(
        "supplier_id", title_case("supplier_name").alias("display_name")
    )


def mailing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mailing label per supplier from its name, contact and address, skipping nulls."""
    label = F.concat_ws(", ", "supplier_name", "supp_contact_name", "supp_address")
    return read_ledger(spark, data_dir).suppliers.select(
        "supplier_id", label.alias("label")
    )


def unreachable_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers whose stored email address is malformed."""
    suppliers = read_ledger(spark, data_dir).suppliers
    return suppliers.filter(~is_email("supp_email")).select("supplier_id", "supp_email")


def supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time order total per supplier."""
    by_supplier = read_ledger(spark, data_dir).orders.groupBy("supplier_id")
    return by_supplier.agg(money_total("order_total_amount").alias("order_total"))


def suppliers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of suppliers by order count."""
    orders = read_ledger(spark, data_dir).orders
    order_counts = orders.groupBy("supplier_id").agg(F.expr("count(*) AS order_count"))
    return order_counts.groupBy("order_count").agg(F.expr("count(*) AS supplier_count"))


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their formatted period and status name."""
    return read_ledger(spark, data_dir).orders.select(
        "*",
        period_text("order_date").alias("order_period"),
        status_name("status_id", ORDER_STATUSES).alias("order_status"),
    )


def order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order reference to the order number shown in reports."""
    orders = read_ledger(spark, data_dir).orders
    return orders.select(
        "order_id", "order_ref", order_number("order_ref").alias("order_number")
    )


def period_orders(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the orders that feed the supplier report for `period`."""
    return filter_orders_by_period(read_ledger(spark, data_dir).orders, period)


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders sorted by date descending."""
    return sort_by_date_desc(read_ledger(spark, data_dir).orders)


def ranked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by total amount. Ties share a rank and leave a gap."""
    ranked = rank_by_amount(read_ledger(spark, data_dir).orders, "order_total_amount")
    return ranked.selectExpr("order_id", "order_total_amount", "rank AS amount_rank")


def order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier contact details for each order with a matching supplier."""
    ledger = read_ledger(spark, data_dir)
    return ledger.orders.join(ledger.suppliers, "supplier_id").select(
        "order_id", "order_ref", "supplier_name", "supp_contact_name", "supp_email"
    )


def orders_with_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header total and the sum of line amounts for each order that has lines."""
    ledger = read_ledger(spark, data_dir)
    line_total = money_total("order_line_amount").alias("line_total")
    line_totals = ledger.lines.groupBy("order_id").agg(line_total)
    return ledger.orders.select("order_id", "order_total_amount").join(
        line_totals, "order_id"
    )


def line_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's lines by header reference; multiple references mean misassigned lines."""
    lines = read_ledger(spark, data_dir).lines
    by_prefix = lines.groupBy(
        "order_id", header_ref("order_line_ref").alias("header_ref")
    )
    return by_prefix.agg(F.expr("count(*) AS line_count"))


def newest_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to the latest line with the same reference, which its invoices link to."""
    lines = read_ledger(spark, data_dir).lines.select("order_line_ref", "order_line_id")
    candidates = lines.withColumnRenamed("order_line_id", "newest_line_id")
    return lookup_max(lines, candidates, ["order_line_ref"], "newest_line_id")
