"""Tests for migration output, violations and commit modes, using the hand-verified example."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from orderloom.model import LEDGER_TABLES, LINES
from orderloom.plans.migration import accounts, runner
from orderloom.plans.migration.extracts import dry_run_each_extract
from orderloom.sources.store import Store
from tests.example import build_example_rows
from tests.support import bag, create_dataframe, collect_rows

TABLES = [*(table.name for table in LEDGER_TABLES), runner.REJECTS_TABLE]

# Example row overrides, paired with the first violation they cause: (stage, src_seq, column, rule).
CONSTRAINT_VIOLATION_CASES = [
    ({14: {"supplier_name": None}}, ("suppliers", 14, "supplier_name", "not_null")),
    ({14: {"supp_email": "ben@beta"}}, ("suppliers", 14, "supp_email", "unique")),
    (
        {14: {"supp_contact_number": "1" * 16}},
        ("suppliers", 14, "supp_contact_1", "length"),
    ),
    (
        {14: {"supp_address": "Bay Rd"}},
        ("purchase_orders", 10, "supplier_id", "ambiguous_lookup"),
    ),
    (
        {1: {"order_date": "31-02-2022"}},
        ("purchase_orders", 1, "order_date", "invalid_date"),
    ),
    ({1: {"order_date": "  "}}, ("purchase_orders", 1, "order_date", "not_null")),
    (
        {1: {"order_total_amount": "n/a"}},
        ("purchase_orders", 1, "order_total_amount", "not_null"),
    ),
    (
        {1: {"order_total_amount": "1e8"}},
        ("purchase_orders", 1, "order_total_amount", "precision"),
    ),
    ({8: {"order_status": "Draft"}}, ("order_lines", 9, "order_id", "not_null")),
    ({10: {"order_ref": "PO003"}}, ("order_lines", 9, "order_id", "ambiguous_lookup")),
    ({2: {"order_status": "Draft"}}, ("order_lines", 2, "status_id", "not_null")),
    ({1: {"invoice_date": "never"}}, ("invoices", 1, "invoice_date", "invalid_date")),
    ({2: {"invoice_amount": "-1e8"}}, ("invoices", 2, "invoice_amount", "precision")),
]


def create_staging_df(spark, overrides=None, repeat=None):
    return create_dataframe(
        spark, "order_staging", build_example_rows(overrides, repeat)
    ).coalesce(2)


def snapshot_tables(store: Store) -> dict:
    return {name: bag(store.read(name)) for name in TABLES}


def column(store: Store, table_name: str, *columns: str) -> list:
    rows = collect_rows(store.read(table_name).orderBy("src_seq").select(*columns))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def test_migration_produces_expected_tables(migrated):
    assert column(
        migrated, "suppliers", "supplier_id", "supp_contact_1", "supp_contact_2"
    ) == [
        (1, "5028011", "57945513"),
        (2, "4656002", None),
        (3, None, None),
    ]
    order_columns = [
        "order_id",
        "order_total_amount",
        "supplier_id",
        "order_date",
        "status_id",
    ]
    assert column(migrated, "purchase_orders", *order_columns) == [
        (1, 10_000, 1, date(2022, 1, 3), 2),
        (2, 9_500, 2, date(2022, 8, 31), 1),
        (3, 800, 1, date(2022, 1, 1), 3),
        (4, 250_000, 3, date(2022, 9, 1), 1),
        (5, 1_200, 2, date(2022, 5, 10), 2),
    ]
    assert column(migrated, "order_lines", "order_id") == [1, 1, 2, 2, 2, 3, 5]
    assert column(migrated, "invoices", "order_line_id") == [1, 2, 4, 4, 5, 6, 7]
    assert column(migrated, "invoices", "status_id") == [1, 1, 1, 2, None, None, None]


def test_load_summary_reconciles_all_rows(migrated):
    assert bag(accounts.summarize_load(migrated.snapshot())) == Counter(
        [
            ("order_status", 4, 0, 0, None),
            ("invoice_status", 2, 0, 0, None),
            ("suppliers", 3, 0, 0, None),
            ("purchase_orders", 5, 0, 1, 271_500),
            ("order_lines", 7, 0, 0, 21_500),
            ("invoices", 7, 0, 7, Decimal("19500.50")),
        ]
    )


@pytest.mark.parametrize(
    ("changes", "fault"),
    CONSTRAINT_VIOLATION_CASES,
    ids=["-".join(v[2:]) for _, v in CONSTRAINT_VIOLATION_CASES],
)
def test_stage_quarantines_constraint_violation(spark, store, changes, fault):
    (table,) = (table for table in LEDGER_TABLES if table.name == fault[0])
    runner.migrate(create_staging_df(spark, changes), store, through=table)
    rejects = column(
        store,
        runner.REJECTS_TABLE,
        "stage",
        "src_seq",
        "column_name",
        "rule",
        "error_code",
    )
    assert rejects == [(*fault, table.error_code)]


def test_dry_run_stops_each_extract_at_first_violation(spark):
    variants = [None, *(overrides for overrides, _ in CONSTRAINT_VIOLATION_CASES)]
    rows = [
        row | {"extract_id": extract_id, "src_seq": 100 * extract_id + row["src_seq"]}
        for extract_id, overrides in enumerate(variants)
        for row in build_example_rows(overrides)
    ]
    results = (
        dry_run_each_extract(create_dataframe(spark, "order_staging", rows))
        .orderBy("extract_id")
        .collect()
    )
    assert tuple(results[0]) == (0, 14, None, None, 3, 5, 7, 7)
    assert [result.failed_stage for result in results[1:]] == [
        violation[0] for _, violation in CONSTRAINT_VIOLATION_CASES
    ]
    assert tuple(results[-1])[2:] == ("invoices", -20004, 3, 5, 7, 0)


def test_rerun_with_different_formatting_and_partitioning_gives_same_output(
    spark, store, migrated
):
    runner.migrate(create_staging_df(spark, repeat=1), store)
    format_overrides = {
        1: {"order_date": "03012022", "order_total_amount": " 1e4"},
        2: {"supp_contact_number": ",502.8011,,5794 5513,999"},
    }
    runner.migrate(create_staging_df(spark, format_overrides).repartition(5), store)
    assert snapshot_tables(store) == snapshot_tables(migrated)


def test_migration_recovers_from_cache_and_shuffle_loss_in_every_stage(
    spark, store, migrated, monkeypatch
):
    number_rows = runner.number_rows
    spark_env = spark._jsc.sc().env()
    evicted_rdd_ids = []

    def number_rows_after_executor_loss(*args, **kwargs):
        block_manager = spark_env.blockManager()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager.master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnHost(
            block_manager.blockManagerId().host()
        )
        return number_rows(*args, **kwargs)

    monkeypatch.setattr(runner, "number_rows", number_rows_after_executor_loss)
    runner.migrate(create_staging_df(spark).repartition(3), store)
    assert len(evicted_rdd_ids) >= len(LEDGER_TABLES)
    assert snapshot_tables(store) == snapshot_tables(migrated)


def test_strict_staged_migration_keeps_committed_stages_and_resumes_after_fix(
    spark, store, migrated
):
    with pytest.raises(runner.MigrationError) as exc_info:
        runner.migrate_in_stages(create_staging_df(spark, repeat=1), store, strict=True)
    assert collect_rows(
        accounts.summarize_strict_migration(store.snapshot(), exc_info.value)
    ) == [
        (1, "suppliers", "committed", 3, None, None, None, None),
        (2, "purchase_orders", "committed", 6, None, None, None, None),
        (3, "order_lines", "failed", 0, 2, 2, -20003, -20005),
        (4, "invoices", "not_run", 0, None, None, None, None),
    ]
    assert LINES.name not in store.snapshot()

    runner.migrate_in_stages(
        create_staging_df(spark).filter("src_seq > 3"), store, strict=True
    )
    assert (
        column(store, "invoices", "src_seq")
        == column(migrated, "invoices", "src_seq")[2:]
    )


def test_strict_atomic_migration_publishes_nothing_when_last_stage_fails(spark, store):
    with pytest.raises(runner.MigrationError, match="-20005.*-20004"):
        runner.migrate(
            create_staging_df(spark, {14: {"invoice_date": "never"}}),
            store,
            strict=True,
        )
    assert store.snapshot().names == []


def test_restart_skips_committed_stages_and_adds_no_duplicates(spark, store, tmp_path):
    staging_df = create_staging_df(
        spark, {14: {"supplier_name": None}, 2: {"order_status": "Draft"}}
    )
    for table, transaction in runner.write_pending_stages(staging_df, store):
        if table is LINES:
            break
        transaction.commit()
    committed_files = store.read("purchase_orders").inputFiles()

    resumed_store = Store(spark, store.folder.path)
    runner.migrate_in_stages(staging_df, resumed_store)
    records = runner.get_stage_records(resumed_store.snapshot())
    assert [record.attempt for record in records.values()] == [1, 1, 2, 2]
    assert resumed_store.read("purchase_orders").inputFiles() == committed_files

    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    runner.migrate(staging_df, baseline_store)
    assert snapshot_tables(resumed_store) == snapshot_tables(baseline_store)

    version = resumed_store.snapshot().version
    runner.migrate_in_stages(staging_df, resumed_store)
    assert resumed_store.snapshot().version == version


def test_append_references_existing_rows_and_is_idempotent(spark, store, migrated):
    store.publish({table.name: migrated.read(table.name) for table in LEDGER_TABLES})
    rows_by_seq = {row["src_seq"]: row for row in build_example_rows()}
    new_rows = [
        rows_by_seq[1] | {"src_seq": 21, "order_ref": "PO009"},
        rows_by_seq[9] | {"src_seq": 22},
        rows_by_seq[14]
        | {"src_seq": 23, "supplier_name": "Delta", "supp_email": "ben@beta"},
        rows_by_seq[14] | {"src_seq": 24, "supplier_name": "Epsilon"},
    ]
    for _ in range(2):
        runner.migrate_append(
            create_dataframe(spark, "order_staging", new_rows), store, "it's april"
        )
    assert store.snapshot().version == 2
    assert collect_rows(accounts.summarize_append(store.snapshot(), "it's april")) == [
        ("suppliers", 3, 1, 1, 4, None),
        ("purchase_orders", 5, 1, 0, 6, 10_000),
        ("order_lines", 7, 1, 0, 8, 800),
        ("invoices", 7, 1, 0, 8, 0),
    ]
    assert column(store, "purchase_orders", "order_id", "supplier_id")[-1] == (6, 1)
    assert column(store, "order_lines", "order_line_id", "order_id")[-1] == (8, 3)
