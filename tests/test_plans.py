"""Check executed query plans for the optimizations that keep jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import all_queries
from orderloom.operators.joins import lookup
from orderloom.plans.migration.stages import validate_suppliers, supplier_candidates
from orderloom.plans.reports.publishing import publish_views
from orderloom.sources.scratch import ADAPTIVE_CACHE_SETTING, measured
from orderloom.sources.tables import read_ledger, read_staging
from tests.support import configured, get_final_plan

QUERIES = all_queries()

# Make small tables behave like large ones: disable auto-broadcast and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_uses_skew_join_where_plain_join_does_not(spark, hot):
    skewed_df = spark.range(60_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, id) AS key"
    )
    grouped_df = spark.range(60_000).groupBy(F.expr("id div 2 AS key")).count()
    assert "skew=true" not in get_final_plan(skewed_df.join(grouped_df, "key", "left"))

    regrouped_df = (
        lookup(skewed_df, grouped_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    assert "skew=true" in get_final_plan(regrouped_df)


@pytest.mark.parametrize(
    "name",
    [
        "order_summary",
        "order_full_details",
        "order_reconciliation",
        "duplicate_invoices",
        "approx_monthly_distincts",
    ],
)
def test_invoices_and_lines_are_scanned_once(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    plan = get_final_plan(result_df)
    (invoice_scan,), (line_scan,) = find_file_scans(plan, "invoices"), find_file_scans(
        plan, "order_lines"
    )
    has_description = "order_description" in result_df.columns
    assert "description" not in (invoice_scan + line_scan if has_description else plan)


def test_supplier_stage_scans_staging_once_with_column_pruning(spark, sample_dir):
    validated_df = validate_suppliers(
        supplier_candidates(read_staging(spark, sample_dir))
    )
    (scan,) = find_file_scans(get_final_plan(validated_df), "order_staging")
    assert "invoice" not in scan and "order_ref" not in scan


def test_cached_lookup_uses_skew_join_with_default_cache_setting(spark):
    skewed_df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with configured(spark, {ADAPTIVE_CACHE_SETTING: "true"}):
        spark.conf.unset(ADAPTIVE_CACHE_SETTING)
        with measured(
            lookup(skewed_df, spark.range(60_000).toDF("key"), ["key"])
        ) as cached_df:
            assert "skew=true" in get_final_plan(cached_df.select("id"))
        assert spark.conf.get(ADAPTIVE_CACHE_SETTING, None) is None


def test_migrate_each_extract_cleans_phone_numbers_once(spark, sample_dir):
    plan = get_final_plan(QUERIES["migrate_each_extract"](spark, sample_dir))
    assert len(set(re.findall(r"supplier-candidates-\w+", plan))) == 1
    assert "supp_contact_number" not in plan


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "supplier_order_summary",
            "purchase_orders",
            "GreaterThanOrEqual(order_date,2022-01-01)",
        ),
        ("pending_invoice_aging", "invoices", "EqualTo(status_id,2)"),
        ("pending_balance_by_day", "invoices", "EqualTo(status_id,2)"),
        ("nth_highest_by_amount", "invoices", "In(order_line_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, table, pushed):
    scans = find_file_scans(get_final_plan(QUERIES[name](spark, sample_dir)), table)
    assert scans and all(pushed in scan for scan in scans)


def test_join_key_filter_is_pushed_down_through_view_and_lookup(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    line_id = ledger.invoices.agg(F.min("order_line_id")).first()[0]
    publish_views(ledger)
    plan = get_final_plan(
        spark.sql(f"SELECT * FROM invoice_details WHERE order_line_id = {line_id}")
    )
    joined_df = lookup(
        ledger.invoices, ledger.lines[["order_line_id"]], ["order_line_id"]
    )
    scans = find_file_scans(plan, "invoices") + find_file_scans(plan, "order_lines")
    scans += find_file_scans(
        get_final_plan(joined_df.filter(f"order_line_id = {line_id}")), "invoices"
    )
    assert [f"EqualTo(order_line_id,{line_id})" in scan for scan in scans] == [True] * 3


def test_reading_merged_invoices_uses_one_join_and_one_shuffle_per_side(
    spark, sample_dir
):
    plan = get_final_plan(QUERIES["merge_invoice_changes"](spark, sample_dir))
    assert plan.count("Join ") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_top_orders_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["top_orders_per_supplier"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*row_number\(\), 2, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "surrogate_keys",
        "ranked_orders",
        "supplier_spend_ranking",
        "order_amount_outliers",
    ],
)
def test_windows_partition_by_block_to_avoid_single_task_sorts(spark, sample_dir, name):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    windows = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert "SinglePartition" not in plan
    assert windows and all("_block#" in window for window in windows)
