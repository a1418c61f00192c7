"""Test reports against the hand-computed example, plus sort order, SQL views and SQL functions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from orderloom.model import Period
from orderloom.plans.migration.queries import migrate_and_report
from orderloom.plans.reports import invoices, orders, publishing, queries, suppliers
from tests.support import bag, configured, create_ledger, collect_rows


@pytest.fixture
def ledger(migrated):
    return migrated.snapshot().ledger()


def test_order_summary(ledger):
    summary = collect_rows(
        orders.order_summary(ledger).drop("order_id", "order_total_amount_nbr")
    )
    assert [row[:5] for row in summary] == [
        (4, "SEP-2022", "GAMMA CO", "250,000.00", "Open"),
        (2, "AUG-2022", "beta stores", "9,500.00", "Open"),
        (5, "MAY-2022", "beta stores", "1,200.00", "Closed"),
        (1, "JAN-2022", "ALPHA-TECH LTD", "10,000.00", "Closed"),
        (3, "JAN-2022", "ALPHA-TECH LTD", "800.00", "Cancelled"),
    ]
    assert [row[5:] for row in summary] == [
        (None, None, "Unknown Status"),
        ("INV_PO002.1", "9,500.50", "To follow up"),
        ("INV_PO005.1", ".00", "To verify"),
        ("INV_PO001.1", "10,000.00", "OK"),
        (None, ".00", "To verify"),
    ]


def test_rollup_sorts_references_by_date_with_nulls_last(ledger):
    assert sorted(collect_rows(invoices.order_invoice_rollup(ledger))) == [
        ("PO001", 10_000, "INV_PO001", "INV_PO001.2|INV_PO001.1"),
        ("PO002", Decimal("9500.50"), "INV_PO002", "INV_PO002.2|INV_PO002.1"),
        ("PO003", 0, None, None),
        ("PO005", 0, "INV_PO005", "INV_PO005.1"),
    ]


@pytest.mark.parametrize("probe", [True, False])
def test_lexicographic_and_numeric_rankings_differ(ledger, probe):
    assert collect_rows(orders.get_nth_highest_orders(ledger, 2, "text", probe)) == [
        (3, 3, "JAN-2022", "Alpha-Tech Ltd", "800.00", "Cancelled", None)
    ]
    assert collect_rows(orders.get_nth_highest_orders(ledger, 2, "amount", probe)) == [
        (
            1,
            1,
            "JAN-2022",
            "Alpha-Tech Ltd",
            "10,000.00",
            "Closed",
            "INV_PO001.2|INV_PO001.1",
        )
    ]


@pytest.mark.parametrize(("n", "rank_by"), [(0, "amount"), (2, "date")])
def test_invalid_ranking_arguments_raise_value_error(ledger, n, rank_by):
    with pytest.raises(ValueError):
        orders.get_nth_highest_orders(ledger, n, rank_by)


def test_supplier_report_period_bounds_are_inclusive(migrated, ledger):
    assert sorted(collect_rows(migrated.read("supplier_order_summary"))) == [
        (1, "ALPHA-TECH LTD", "Ana Roy", "502-8011", "5794-5513", 2, 10_800),
        (2, "beta stores", "Ben Li", "465-6002", None, 2, 10_700),
    ]
    one_day = Period(date(2022, 9, 1), date(2022, 9, 1))
    assert collect_rows(suppliers.supplier_order_summary(ledger, one_day)) == [
        (3, "GAMMA CO", None, None, None, 1, 250_000)
    ]


def test_invalid_phone_length_is_reported_and_raises_only_in_strict_mode(spark):
    ledger = create_ledger(
        spark,
        suppliers=[(n, None, None, None, "", "123", None) for n in (1, 2)],
        purchase_orders=[(1, "ABCDE", None, Decimal(5), 1, date(2022, 3, 1), 1)],
    )
    assert collect_rows(suppliers.supplier_order_summary(ledger)) == [
        (1, None, None, None, None, 0, 5)
    ]
    assert collect_rows(suppliers.phone_faults(ledger)) == [(1, 2, "123", -20003)]
    with pytest.raises(PySparkException, match="-20003.*123"):
        suppliers.supplier_order_summary(ledger, strict=True).collect()


def test_invoices_are_aggregated_per_reference_and_action_is_per_order(spark):
    ledger = create_ledger(
        spark,
        purchase_orders=[
            (n, "PO001", None, Decimal(1), 9, date(2022, 3, n), 1) for n in (1, 2, 3)
        ],
        order_lines=[(n, n, None, Decimal(1), 1, "PO001-1") for n in (1, 2)],
        invoices=[
            (1, "B", None, 1, None, Decimal(10), None, 1),
            (2, "A", None, 2, None, Decimal(5), None, 2),
        ],
    )
    summary_df = orders.order_summary(ledger).select(
        "invoice_reference", "invoice_amount", "action"
    )
    assert collect_rows(summary_df) == [
        ("A", "15.00", "Unknown Status"),
        ("A", "15.00", "To follow up"),
        ("A", "15.00", "OK"),
    ]


@pytest.mark.parametrize("report", [queries.order_summary, queries.order_full_details])
def test_rows_are_sorted_by_date_descending_across_partitions(
    spark, sample_dir, report
):
    orders_df = spark.read.parquet(f"{sample_dir}/purchase_orders.parquet")
    date_by_order = dict(orders_df.select("order_id", "order_date").collect())
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_dates = [
            date_by_order[row.order_id] for row in report(spark, sample_dir).collect()
        ]
    assert actual_dates == sorted(date_by_order.values(), reverse=True)


def test_stored_summary_is_sorted_by_date_descending(spark, small_dir):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary = migrate_and_report(spark, small_dir).collect()
    months = [datetime.strptime(row.order_period, "%b-%Y") for row in summary]
    assert len(set(months)) > 1 and months == sorted(months, reverse=True)


def test_views_read_ledger_files_directly_and_can_be_replaced(spark, ledger):
    publishing.publish_views(ledger)
    join_sql = (
        "SELECT action FROM second_highest_order JOIN order_summary USING (order_id)"
    )
    assert collect_rows(spark.sql(join_sql)) == [("To verify",)]
    tables = (ledger.suppliers, ledger.orders, ledger.lines, ledger.invoices)
    ledger_files = {file for table in tables for file in table.inputFiles()}
    for name in publishing.build_report_views(ledger):
        assert set() < set(spark.table(name).inputFiles()) <= ledger_files

    publishing.publish_views(
        ledger.replacing(purchase_orders=ledger.orders.filter("order_id < 3"))
    )
    assert collect_rows(spark.sql(join_sql)) == [("OK",)]


def test_invoice_action_sql_function_handles_known_unknown_and_null_ids(spark, ledger):
    publishing.register_invoice_action(ledger)
    ids = "VALUES (1), (2), (3), (4), (9), (NULL) t(id)"
    actions_df = spark.sql(f"SELECT id, invoice_action(id) FROM {ids}")
    unknown = [(order_id, "Unknown Status") for order_id in (4, 9, None)]
    assert bag(actions_df) == Counter(
        [(1, "OK"), (2, "To follow up"), (3, "To verify"), *unknown]
    )
