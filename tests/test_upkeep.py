"""Tests for idempotency and incremental processing of merges, upserts, refreshes and exports."""

from datetime import date, datetime
from pathlib import Path

import pytest

from orderloom.model import (
    INVOICES,
    ORDERS,
    PENDING,
    REPORTING_PERIOD,
    SUPPLIERS,
    Period,
)
from orderloom.plans.payables.queries import pending_balance_by_day
from orderloom.plans.reports.orders import order_summary
from orderloom.plans.upkeep import duckdb_sql, exports, invoices, summaries, upserts
from orderloom.sources.stored_ledger import copy_to_scratch_store
from orderloom.sources.tables import read_ledger, read_table
from tests.support import bag, run_duckdb_query, create_dataframe, collect_rows


def split_into_batches(changes_df, *bucket_ids: int):
    return [
        changes_df.filter(f"pmod(hash(change_id), 3) = {bucket_id}")
        for bucket_id in bucket_ids
    ]


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "invoice_changes")
    scratch_store = copy_to_scratch_store(read_ledger(spark, awkward_dir), [INVOICES])
    for batch_df in split_into_batches(changes_df, 2, 0, 1, 2):
        with scratch_store.begin() as transaction:
            invoices.merge_changes(transaction, batch_df)
    expected = run_duckdb_query(awkward_dir, duckdb_sql.MERGE_INVOICE_CHANGES)
    assert bag(invoices.with_last_change(scratch_store.snapshot())) == bag(expected)

    merged_rows = expected.to_pylist()
    pending_amounts = [
        row["invoice_amount"] or 0 for row in merged_rows if row["status_id"] == PENDING
    ]
    latest_balance = max(collect_rows(pending_balance_by_day(spark, awkward_dir)))
    assert latest_balance[1:3] == (len(pending_amounts), sum(pending_amounts))


def test_purge_orphans_is_idempotent(spark, awkward_dir):
    scratch_store = copy_to_scratch_store(read_ledger(spark, awkward_dir), [INVOICES])
    expected = bag(run_duckdb_query(awkward_dir, duckdb_sql.PURGE_ORPHAN_INVOICES))
    for _ in range(2):
        with scratch_store.begin() as transaction:
            invoices.purge_orphans(transaction)
        assert bag(scratch_store.read("invoices")) == expected


def test_incremental_summary_refresh_matches_full_recompute(spark, store, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    store.publish(
        {"invoices": ledger.invoices, summaries.SUMMARY_TABLE: order_summary(ledger)}
    )
    changed_counts = []
    for batch_df in split_into_batches(
        read_table(spark, awkward_dir, "invoice_changes"), 1, 0, 1
    ):
        with store.begin() as transaction:
            changed_counts.append(
                summaries.refresh_order_summary(transaction, ledger, batch_df).count()
            )
    recomputed_df = order_summary(ledger.replacing(invoices=store.read("invoices")))
    assert bag(store.read(summaries.SUMMARY_TABLE)) == bag(recomputed_df)
    assert changed_counts[0] and changed_counts[1] and not changed_counts[2]


def test_order_upsert_is_idempotent_for_orders_and_rejects(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "order_feed")
    scratch_store = copy_to_scratch_store(
        read_ledger(spark, awkward_dir), [SUPPLIERS, ORDERS]
    )
    outcomes, table_states = [], []
    for _ in range(2):
        with scratch_store.begin() as transaction:
            changed_df = upserts.upsert_orders(transaction, feed_df)
        outcomes.append({row.outcome for row in changed_df.collect()})
        table_names = (ORDERS.name, upserts.get_rejected_entries_table_name(ORDERS))
        table_states.append([bag(scratch_store.read(name)) for name in table_names])
    assert outcomes == [{"inserted", "updated"}, set()]
    assert table_states[0] == table_states[1] and set(table_states[0][1].values()) == {
        1
    }


def test_late_arriving_entry_does_not_overwrite_newer_entry(spark, store):
    store.publish({SUPPLIERS.name: create_dataframe(spark, SUPPLIERS.name, [])})
    for day, address in ((2, "typed second"), (1, "typed first")):
        entry = {
            "entry_id": day,
            "entered_at": datetime(2023, 4, day),
            "supp_address": address,
        }
        feed_df = create_dataframe(
            spark, "order_feed", [entry | {"supplier_name": "Alpha"}]
        )
        with store.begin() as transaction:
            upserts.upsert_suppliers(transaction, feed_df)
    assert collect_rows(store.read(SUPPLIERS.name).select("supp_address")) == [
        ("typed second",)
    ]


def test_supplier_upsert_writes_unique_emails_and_records_rejection_reasons(
    spark, awkward_dir
):
    scratch_store = copy_to_scratch_store(read_ledger(spark, awkward_dir), [SUPPLIERS])
    feed_df = read_table(spark, awkward_dir, "order_feed")
    with scratch_store.begin() as transaction:
        changed_df = upserts.upsert_suppliers(transaction, feed_df)
    emails_by_id = dict(
        scratch_store.read(SUPPLIERS.name).select("supplier_id", "supp_email").collect()
    )
    upserted_emails = [
        emails_by_id[row.supplier_id]
        for row in changed_df.collect()
        if emails_by_id[row.supplier_id]
    ]
    assert upserted_emails and all(
        list(emails_by_id.values()).count(email) == 1 for email in upserted_emails
    )

    rejected_rows = scratch_store.read(
        upserts.get_rejected_entries_table_name(SUPPLIERS)
    ).collect()
    assert len({row.entry_id for row in rejected_rows}) == len(rejected_rows)
    assert {row.reason for row in rejected_rows} >= {
        "supplier_name: not_null",
        "supplier_name: ambiguous_lookup",
        "supp_email: unique",
    }


def test_export_overwrites_only_month_partitions_in_period(spark, small_dir, store):
    def get_partition_dirs() -> set[Path]:
        return {
            Path(file).parent for file in store.read(exports.EXPORT_TABLE).inputFiles()
        }

    orders_df = read_ledger(spark, small_dir).orders
    exports.export_by_month(orders_df, store, 1)
    original_dirs = get_partition_dirs()
    without_march_df = orders_df.filter(
        "order_date NOT BETWEEN '2022-03-01' AND '2022-03-31'"
    )
    exports.export_by_month(without_march_df, store, 2, REPORTING_PERIOD)
    replaced_partitions = {
        folder.name for folder in original_dirs - get_partition_dirs()
    }
    assert replaced_partitions == {f"part=2022-{month:02}-01" for month in range(1, 9)}
    assert bag(store.read(exports.EXPORT_TABLE).select(orders_df.columns)) == bag(
        without_march_df
    )

    with pytest.raises(ValueError, match="whole"):
        exports.export_by_month(
            orders_df, store, 3, Period(date(2022, 1, 1), date(2022, 1, 15))
        )
