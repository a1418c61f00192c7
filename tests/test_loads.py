"""Tests for feed loading, load withdrawal and ledger audits. All records are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.model import LEDGER_TABLES
from orderloom.plans.integrity.audit import audit_ledger
from orderloom.plans.migration import runner
from orderloom.plans.upkeep import feed, invoices
from orderloom.plans.upkeep.withdrawal import CannotWithdraw, summarize_keys, withdraw
from orderloom.sources.stored_ledger import copy_to_scratch_store
from tests.example import build_example_rows
from tests.support import (
    bag,
    get_final_plan,
    create_dataframe,
    create_ledger,
    collect_rows,
)

DAY = date(2022, 1, 1)
TYPED_AT = datetime(2023, 4, 1)
TEN = Decimal(10)
EXISTING_TABLES = {
    "suppliers": [(5, "Alpha")],
    "purchase_orders": [(50, "OLD01", None, TEN, 5, DAY, 1)],
    "order_lines": [(500, 50, None, TEN, 1, "OLD01-1")],
    "invoices": [{"invoice_id": 5000, "order_line_id": 500}, {"invoice_id": 5001}],
}


@pytest.fixture
def target(spark):
    return copy_to_scratch_store(create_ledger(spark, **EXISTING_TABLES), LEDGER_TABLES)


def snapshot_tables(store) -> list[Counter]:
    return [
        bag(store.read(table.name).select(table.columns)) for table in LEDGER_TABLES
    ]


def make_entry(
    entry_id: int, order_ref: str, supplier: str | None = "Beta", **overrides
) -> dict:
    defaults = {
        "order_status": "Open",
        "order_date": "1-1-2022",
        "order_total_amount": "7",
    }
    ids = {"entry_id": entry_id, "entered_at": TYPED_AT, "order_ref": order_ref}
    return (
        ids
        | defaults
        | {"supplier_name": supplier, "order_line_amount": "3"}
        | overrides
    )


ENTRIES = [
    make_entry(1, "NEW01-1", invoice_amount="2"),
    make_entry(2, "NEW01"),
    *[make_entry(3, "OLD01-1", invoice_amount="4")] * 2,
    make_entry(4, "NEW02", supplier=None),
    make_entry(5, "NEW02-1", invoice_date="soon"),
]


def test_feed_loads_all_tables_idempotently_and_quarantines_invalid_entries(
    spark, target
):
    for _ in range(2):
        feed.load_feed(create_dataframe(spark, "order_feed", ENTRIES), target, "april")
    snapshot = target.snapshot()
    assert snapshot.version == 2
    assert sorted(collect_rows(feed.summarize_order_load(snapshot, "april"))) == [
        (50, "OLD01", 5, 10, "unchanged", 2, 13, 2, 4, 502, 5003),
        (51, "NEW01", 6, 7, "inserted", 1, 3, 1, 2, 501, 5002),
    ]
    assert sorted(collect_rows(feed.get_quarantined_entries(snapshot, "april"))) == [
        (4, "purchase_orders", "supplier_id: not_null"),
        (4, "suppliers", "supplier_name: not_null"),
        (5, "invoices", "invoice_date: invalid_date"),
        (5, "order_lines", "order_id: not_null"),
    ]

    feed.load_feed(
        create_dataframe(spark, "order_feed", [*ENTRIES, make_entry(6, "NEW01-2")]),
        target,
        "may",
    )
    assert target.read("order_lines").count() == 4
    with pytest.raises(CannotWithdraw, match="feed"):
        withdraw(target, "may")


def test_failed_feed_load_leaves_tables_unchanged(spark, target, monkeypatch):
    before = snapshot_tables(target)
    monkeypatch.setattr(feed, "load_stage", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        feed.load_feed(create_dataframe(spark, "order_feed", ENTRIES), target, "april")
    assert snapshot_tables(target) == before


def test_withdrawal_restores_rows_and_deleted_keys_are_not_reused(spark, target):
    with target.begin() as transaction:
        invoices.purge_orphans(transaction)
    before = snapshot_tables(target)
    staging_df = create_dataframe(spark, "order_staging", build_example_rows())
    runner.migrate_append(staging_df, target, "first", reuse_keys=False)
    for _ in range(2):
        withdraw(target, "first")
    assert snapshot_tables(target) == before and target.snapshot().version == 4

    runner.migrate_append(staging_df, target, "second", reuse_keys=False)
    # Each load adds 3 suppliers, 5 orders, 7 lines and 7 invoices; invoice 5001 was purged.
    assert collect_rows(summarize_keys(target.snapshot())) == [
        ("suppliers", 4, 11, 11, None),
        ("purchase_orders", 6, 60, 60, 11),
        ("order_lines", 8, 514, 514, 60),
        ("invoices", 8, 5015, 5015, 514),
    ]
    runner.migrate_append(staging_df.limit(0), target, "third")
    with pytest.raises(CannotWithdraw, match="newest"):
        withdraw(target, "second")


def test_reads_do_not_shuffle_after_withdrawal_and_reload(spark, target):
    staging_df = create_dataframe(spark, "order_staging", build_example_rows())
    runner.migrate_append(staging_df, target, "first", reuse_keys=False)
    first_snapshot = target.snapshot()
    withdraw(target, "first")
    runner.migrate_append(staging_df, target, "second", reuse_keys=False)
    for table in LEDGER_TABLES:
        assert "Exchange" not in get_final_plan(target.read(table.name))
        assert (
            target.read(table.name).count() == first_snapshot.read(table.name).count()
        )


def test_audit_reports_only_injected_violations(spark):
    long_email = "é" * 51
    invalid_rows = {
        "suppliers": [(6, "", *[None] * 4, long_email), (7, *[None] * 5, long_email)],
        "purchase_orders": [(50, "TWICE", None, TEN, 7, DAY, 9)],
        "order_lines": [(None, 51, None, TEN, 1, "x" * 50)],
        "invoices": [
            {"invoice_id": 5002, "order_line_id": 501, "invoice_reference": "x" * 31}
        ],
    }
    ledger = create_ledger(
        spark,
        **{name: EXISTING_TABLES[name] + invalid_rows[name] for name in EXISTING_TABLES}
    )
    findings = collect_rows(audit_ledger(ledger))
    assert len({row[:3] for row in findings}) == 34
    assert ("suppliers", "supp_address", "length", None, 0, 0, None) in findings
    assert Counter(row for row in findings if row[4]) == Counter(
        [("suppliers", "supp_email", "unique", n, 2, 2, long_email) for n in (6, 7)]
        + [("suppliers", "supp_email", "length", n, 2, 2, long_email) for n in (6, 7)]
        + [
            ("suppliers", "supplier_name", "not_null", 7, 1, 2, "(missing)"),
            ("purchase_orders", "order_id", "primary_key", 50, 2, 2, "50"),
            ("purchase_orders", "status_id", "foreign_key", 50, 1, 2, "9"),
            ("order_lines", "order_line_id", "primary_key", None, 1, 1, "(missing)"),
            ("order_lines", "order_id", "foreign_key", None, 1, 2, "51"),
            ("invoices", "order_line_id", "foreign_key", 5002, 1, 2, "501"),
            ("invoices", "invoice_reference", "length", 5002, 1, 1, "x" * 31),
        ]
    )
