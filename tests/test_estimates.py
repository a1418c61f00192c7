"""Tests that sketch-based statistics match exact results within their stated error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from orderloom.model import MONEY
from orderloom.plans.intake.profiling import find_hot_keys
from orderloom.plans.payables import estimates, queries
from orderloom.plans.reports.duckdb_sql import INVOICES_WITH_ORDERS
from orderloom.plans.reports.invoices import join_invoices_to_orders
from orderloom.sources.tables import read_ledger, read_staging
from tests.support import run_duckdb_query, collect_rows

EXACT_DISTINCT_COUNTS_SQL = f"""
SELECT coalesce(period, 'ALL') AS label, count(*) AS invoices,
       count(DISTINCT invoice_reference) AS refs, count(DISTINCT order_id) AS orders,
       count(DISTINCT supplier_id) AS suppliers
FROM (SELECT *, upper(strftime(invoice_date, '%b-%Y')) AS period FROM {INVOICES_WITH_ORDERS})
WHERE period IS NOT NULL GROUP BY ROLLUP (period)
"""


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_monthly_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = sorted(collect_rows(queries.approx_monthly_distincts(spark, data_dir)))
    exact = sorted(collect_rows(run_duckdb_query(data_dir, EXACT_DISTINCT_COUNTS_SQL)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


@pytest.mark.parametrize(
    ("folder", "copies"), [("sample_dir", 1), ("awkward_dir", 200)]
)
def test_invoice_quantiles(spark, request, folder, copies):
    ledger = read_ledger(spark, request.getfixturevalue(folder))
    replicated_df = ledger.invoices.selectExpr(
        "*", f"explode(sequence(1, {copies})) AS copy"
    )
    scaled_df = replicated_df.withColumn(
        "invoice_amount", F.expr("invoice_amount / copy").cast(MONEY)
    )
    ledger = ledger.replacing(invoices=scaled_df.repartition(8))
    amounts = {}
    joined_df = join_invoices_to_orders(ledger, "inner").select(
        "supplier_id", "invoice_amount"
    )
    for supplier_id, amount in sorted(collect_rows(joined_df.dropna())):
        amounts.setdefault(supplier_id, []).append(amount)

    estimated = collect_rows(estimates.estimate_invoice_quantiles(ledger))
    assert {row[0]: row[1] for row in estimated} == {
        key: len(values) for key, values in amounts.items()
    }
    for supplier_id, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = ceil((probability + 0.005) * count)
            assert value in amounts[supplier_id][min_rank - 1 : max_rank]


def assert_heavy_keys_are_within_bounds(staging_df):
    row_count = staging_df.count()
    keys_df = staging_df.selectExpr(
        "stack(2, 'supplier_name', supplier_name, "
        "'header_ref', IF(length(order_ref) < 5, NULL, left(order_ref, 5))) AS (name, value)"
    )
    exact = {
        row[:2]: row[2]
        for row in collect_rows(keys_df.dropna().groupBy("name", "value").count())
    }
    estimated = {row[:2]: row[2] for row in collect_rows(find_hot_keys(staging_df))}
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= 0.002 * row_count
    }
    for key, estimate in estimated.items():
        assert exact[key] >= 0.001 * row_count
        assert abs(estimate - exact[key]) <= 0.001 * row_count


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hot_keys(spark, request, folder):
    assert_heavy_keys_are_within_bounds(
        read_staging(spark, request.getfixturevalue(folder))
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    staging_df = spark.range(0, 120_000, numPartitions=3).selectExpr(
        "id * 20 AS src_seq",
        """CASE WHEN id % 500 = 1 THEN 'just heavy' WHEN id % 1100 = 2 THEN 'too light'
                WHEN id % 3 = 0 THEN 'a third' ELSE CAST(id AS string) END AS supplier_name""",
        "IF(id % 2 = 0, NULL, 'PO001-1') AS order_ref",
    )
    assert_heavy_keys_are_within_bounds(staging_df)
