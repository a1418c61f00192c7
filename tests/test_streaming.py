"""Tests that streaming jobs match batch results regardless of batching, ordering and restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.sources.store import Store, Transaction
from orderloom.sources.tables import Ledger, read_ledger, stream_table
from orderloom.streaming import actions, duckdb_sql, entries, matching, totals
from tests.support import (
    create_arrow_table,
    bag,
    configured,
    run_duckdb_query,
    count_rows_written,
    collect_rows,
)

# Job name -> (start function, result reader, DuckDB query for the expected result).
FEED_JOBS = {
    "cleansing": (
        entries.start_cleansing,
        entries.all_entries,
        duckdb_sql.STREAM_FEED_CLEANSE,
    ),
    "quality": (
        entries.start_quality,
        lambda snapshot: snapshot.read(entries.QUALITY),
        duckdb_sql.STREAM_FEED_QUALITY,
    ),
    "register": (
        entries.start_register,
        lambda snapshot: snapshot.read(entries.SUPPLIER_REGISTER_TABLE),
        duckdb_sql.STREAM_NEW_SUPPLIERS,
    ),
    "totals": (
        totals.start_totals,
        lambda snapshot: snapshot.read(totals.TOTALS),
        duckdb_sql.STREAM_SUPPLIER_TOTALS,
    ),
    "matching": (
        matching.start_matching,
        matching.all_lines,
        duckdb_sql.STREAM_LINE_HEADER_MATCH,
    ),
}


class StreamHarness:
    """Writes source files one at a time and restarts a streaming job to process the backlog."""

    def __init__(self, spark, folder: Path, table: str, start):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def deliver(self, arrow_table) -> None:
        temp_file = self.folder / "incoming"
        pq.write_table(arrow_table, temp_file)
        temp_file.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def catch_up(self):
        target = Store(self.spark, str(self.folder / "store"))
        source_df = stream_table(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.start(source_df, target).awaitTermination()
        return target.snapshot()


def run_with_two_crashes(harness: StreamHarness, data_dir: str, monkeypatch):
    """Stream a table in three batches, crashing before the first commit and after the second."""
    original_commit = Transaction.commit
    crash_points = {0: "before", 1: "after"}

    def commit_with_injected_failure(transaction: Transaction) -> None:
        batch_ids = transaction.notes.get("batches", {})
        crash_point = crash_points.pop(max(batch_ids.values(), default=None), None)
        if crash_point != "before":
            original_commit(transaction)
        if crash_point:
            raise RuntimeError("power cut")

    monkeypatch.setattr(Transaction, "commit", commit_with_injected_failure)
    # Lower the limits so the third batch also triggers compaction of earlier writes.
    monkeypatch.setattr("orderloom.sources.store.MAX_PATCHES", 2)
    monkeypatch.setattr("orderloom.sources.store.MAX_APPENDS", 2)
    arrow_table = pq.read_table(f"{data_dir}/{harness.table}.parquet")
    for batch_index in range(2):
        harness.deliver(arrow_table[batch_index::3])
        with pytest.raises(StreamingQueryException, match="power cut"):
            harness.catch_up()
    harness.deliver(arrow_table[2::3])
    return harness.catch_up()


@pytest.mark.parametrize("job", FEED_JOBS)
def test_feed_job_processes_exactly_once(
    spark, tmp_path, awkward_dir, monkeypatch, job
):
    start, read_result, expected_sql = FEED_JOBS[job]
    snapshot = run_with_two_crashes(
        StreamHarness(spark, tmp_path, "order_feed", start), awkward_dir, monkeypatch
    )
    assert snapshot.version == 3
    assert bag(read_result(snapshot)) == bag(
        run_duckdb_query(awkward_dir, expected_sql)
    )


def test_actions_job_processes_exactly_once(spark, tmp_path, awkward_dir, monkeypatch):
    def start(changes_df, target):
        return actions.start_actions_stream(
            changes_df, read_ledger(spark, awkward_dir), target
        )

    harness = StreamHarness(spark, tmp_path, "invoice_changes", start)
    actions_df = run_with_two_crashes(harness, awkward_dir, monkeypatch).read(
        actions.ACTIONS
    )
    expected = run_duckdb_query(awkward_dir, duckdb_sql.STREAM_INVOICE_ACTION)
    assert bag(actions_df.select(expected.column_names)) == bag(expected)


def make_entry(entry_id: int, hours: float, order_ref: str, **fields) -> dict:
    entered_at = datetime(2023, 4, 10) + timedelta(hours=hours)
    return {
        "entry_id": entry_id,
        "entered_at": entered_at,
        "order_ref": order_ref,
        **fields,
    }


def test_line_matches_headers_within_one_week_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_feed", matching.start_matching)

    def process_entries(*feed_rows: dict) -> set:
        harness.deliver(create_arrow_table("order_feed", feed_rows))
        return {row[:2] for row in collect_rows(matching.all_lines(harness.catch_up()))}

    assert process_entries(
        make_entry(1, 0, "PO001-1"), make_entry(2, 168.01, "PO001")
    ) == {(1, None)}
    assert process_entries(
        make_entry(3, -168, "PO001"), make_entry(4, 168, "PO001")
    ) == {(1, 3), (1, 4)}


def test_correction_retracts_order_from_previous_supplier_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_feed", totals.start_totals)

    def process_header(entry_id: int, hours: int, supplier: str) -> list:
        fields = {
            "order_status": "Open",
            "order_date": "2-4-2023",
            "order_total_amount": "5",
        }
        header = make_entry(entry_id, hours, "PO001", supplier_name=supplier, **fields)
        harness.deliver(create_arrow_table("order_feed", [header]))
        return collect_rows(harness.catch_up().read(totals.TOTALS).drop("order_month"))

    assert process_header(1, 1, "Alpha") == [("Alpha", 1, 5)]
    assert process_header(2, 3, "Beta") == [("Beta", 1, 5)]
    assert process_header(3, 2, "Typed earlier, arrived later") == [("Beta", 1, 5)]


def test_job_with_trigger_interval_processes_new_files_while_running(
    spark, store, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "order_feed", start=None)
    feed_df = stream_table(spark, str(tmp_path), "order_feed")
    query = entries.start_cleansing(feed_df, store, interval="200 milliseconds")
    try:
        for entry_ids in ([1], [1, 2]):
            harness.deliver(
                create_arrow_table(
                    "order_feed", [make_entry(n, 0, "PO001") for n in entry_ids]
                )
            )
            # Call twice: the first call may return after a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            stored_rows = entries.all_entries(store.snapshot()).collect()
            assert sorted(row.entry_id for row in stored_rows) == entry_ids
    finally:
        query.stop()


HISTORY_ROW_COUNT = 50_000
# Source columns for each job's batches and for the ledger that invoice changes apply to.
HISTORY_COLUMN_EXPRS = {
    **dict.fromkeys(
        ["entry_id", "change_id", "invoice_id", "order_line_id", "order_id"], "id"
    ),
    **dict.fromkeys(
        ["entered_at", "changed_at"], "TIMESTAMP_NTZ '2023-04-01 00:00:00'"
    ),
    "order_ref": "lpad(id, 5, '0')",
    "supplier_name": "string(id)",
    "order_month": "DATE '2023-04-01'",
    "amount": "5.00",
    "op": "'U'",
    "status_id": "2L",
}


@pytest.mark.parametrize("batch_size", [20, 1500])
@pytest.mark.parametrize("job", ["totals", "actions", "matching"])
def test_rows_written_scale_with_batch_size(spark, store, job, batch_size):
    column_exprs = {name: F.expr(sql) for name, sql in HISTORY_COLUMN_EXPRS.items()}
    store.publish({"rows": spark.range(HISTORY_ROW_COUNT).withColumns(column_exprs)})
    history_df = store.read("rows")
    next_day = F.expr("entered_at + INTERVAL 1 DAY")
    batch_df = history_df.filter(f"id < {batch_size}").withColumns(
        {"entered_at": next_day, "changed_at": next_day}
    )
    columns = ["order_ref", "entered_at", "entry_id"]
    if job == "totals":
        apply_batch, columns = totals.apply_headers, [
            *columns,
            "supplier_name",
            "order_month",
            "amount",
        ]
    elif job == "matching":
        apply_batch = matching.apply_entries
        history_df = history_df.withColumn("order_ref", F.expr("order_ref || '-1'"))
    else:
        ledger = Ledger.of(
            purchase_orders=history_df, order_lines=history_df, invoices=history_df
        )
        actions.initialize_actions(ledger, store)
        apply_batch = partial(actions.apply_changes, ledger=ledger)
        columns = [
            "invoice_id",
            "changed_at",
            "change_id",
            "op",
            "status_id",
            "order_line_id",
        ]

    transaction = store.begin()
    apply_batch(transaction, history_df.select(columns))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        rows_written = count_rows_written(
            spark, lambda: apply_batch(transaction, batch_df.select(columns))
        )
    assert batch_size <= rows_written <= 25 * batch_size
