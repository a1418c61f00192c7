"""Tests for loading and publishing drafts and for seeding lookup tables."""

from datetime import date
from decimal import Decimal

from orderloom.model import LEDGER_TABLES, SUPPLIERS
from orderloom.plans.integrity import constraints
from orderloom.plans.integrity.loading import (
    Offer,
    load_drafts,
    get_quarantine_table_name,
)
from orderloom.sources.stored_ledger import seed_statuses
from orderloom.sources.tables import read_drafts
from tests.support import get_parquet_mtimes, collect_rows, write_tables

DAY = date(2022, 1, 1)
VALID_DRAFTS = {
    "draft_suppliers": [{"row_id": 1, "supplier_id": 7, "supplier_name": "Alpha"}],
    "draft_orders": [(1, 70, "PO001", "", Decimal("1.005"), 7, DAY, 1)],
    "draft_lines": [(1, 700, 70, None, Decimal("-1.005"), 4, "PO001-1")],
    "draft_invoices": [
        {"row_id": 1, "invoice_id": 1, "order_line_id": 700},
        {"row_id": 2, "invoice_id": 2},
    ],
}
DRAFTS_MISSING_SUPPLIER_NAME = VALID_DRAFTS | {
    "draft_suppliers": [{"row_id": 1, "supplier_id": 7}]
}


def create_drafts(spark, data_dir, tables):
    data_dir.mkdir()
    return read_drafts(spark, write_tables(data_dir, **tables))


def test_loaded_tables_satisfy_all_constraints(spark, store, awkward_dir):
    load_drafts(read_drafts(spark, awkward_dir), store)
    ledger = store.snapshot().ledger()
    violations = [
        constraints.unique_violations(ledger.suppliers, SUPPLIERS, "supp_email")
    ]
    for table in LEDGER_TABLES:
        df = ledger[table]
        assert (
            not df.isEmpty()
            and not store.read(get_quarantine_table_name(table)).isEmpty()
        )
        violations.append(constraints.primary_key_violations(df, table))
        violations.append(constraints.length_violations(df, table))
        if constraints.required_checks(table):
            violations.append(constraints.not_null_violations(df, table))
        if table.parent:
            violations.append(
                constraints.foreign_key_violations(df, table, ledger[table.parent])
            )
            violations.append(constraints.precision_violations(df, table))
    assert all(violations_df.isEmpty() for violations_df in violations)


def test_rejection_cascades_to_child_rows_and_records_reason(spark, store, tmp_path):
    load_drafts(
        create_drafts(spark, tmp_path / "drafts", DRAFTS_MISSING_SUPPLIER_NAME), store
    )
    supplier_rejects, *child_rejects = (
        store.read(get_quarantine_table_name(table)).collect()
        for table in LEDGER_TABLES
    )
    assert [tuple(violation) for violation in supplier_rejects[0].faults] == [
        ("supplier_name", "not_null", "(missing)")
    ]
    assert [[row.outcome for row in rows] for rows in child_rejects] == [
        ["parent_rejected"]
    ] * 3
    assert collect_rows(store.read("invoices").select("invoice_id")) == [(2,)]


def test_only_valid_drafts_replace_published_tables(spark, store, tmp_path):
    assert Offer.validate(
        create_drafts(spark, tmp_path / "sound", VALID_DRAFTS)
    ).publish(store)
    published_rows = [(70, "PO001", None, Decimal("1.01"), 7, DAY, 1)]
    assert collect_rows(store.read("purchase_orders")) == published_rows

    invalid_tables = Offer.validate(
        create_drafts(spark, tmp_path / "faulty", DRAFTS_MISSING_SUPPLIER_NAME)
    )
    assert not invalid_tables.publish(store)
    invalid_tables.without_failures().write(store.begin(), LEDGER_TABLES[:2])
    assert collect_rows(store.read("purchase_orders")) == published_rows

    assert invalid_tables.without_failures().publish(store)
    assert [store.read(table.name).count() for table in LEDGER_TABLES] == [0, 0, 0, 1]


def test_seed_statuses_is_idempotent(store):
    mtimes = []
    for _ in range(2):
        with store.begin() as transaction:
            seed_statuses(transaction)
        mtimes.append(get_parquet_mtimes(store.folder.path))
    assert mtimes[0] == mtimes[1]
    assert collect_rows(store.read("invoice_status")) == [(1, "Paid"), (2, "Pending")]
