"""Migration control totals, computed from the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.totals import money_total
from orderloom.model import LEDGER_TABLES, MONEY_TOTAL, STATUS_LOOKUPS, Table
from orderloom.operators.joins import union_all
from orderloom.plans.migration.runner import MigrationError, get_stage_records
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import create_literal_df


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return a full load's loaded, rejected and dropped row counts and loaded amount per table."""
    records = get_stage_records(snapshot)

    def summarize(name: str, rejected: int, dropped: int, amount: Column) -> DataFrame:
        return snapshot.read(name).select(
            F.expr(f"'{name}' AS table_name"),
            F.expr("count(*) AS loaded_rows"),
            F.expr(f"{rejected}L AS rejected_rows"),
            F.expr(f"{dropped}L AS dropped_rows"),
            amount.alias("amount_total"),
        )

    summaries = [summarize(name, 0, 0, F.lit(None)) for name in STATUS_LOOKUPS]
    for table in LEDGER_TABLES:
        record = records[table.name]
        summaries.append(
            summarize(table.name, record.rejected, record.dropped, _sum_amount(table))
        )
    return union_all(summaries)


def summarize_attempts(snapshot: Snapshot) -> DataFrame:
    """Return each table's control totals and the staged migration attempt that committed it."""
    records = get_stage_records(snapshot)

    def summarize(table: Table) -> DataFrame:
        parent_count = (
            f"count(DISTINCT {table.parent.key})"
            if table.parent
            else "CAST(NULL AS bigint)"
        )
        return snapshot.read(table.name).select(
            F.expr(f"'{table.name}' AS table_name"),
            F.expr(f"{records[table.name].attempt} AS attempt"),
            F.expr("count(*) AS row_count"),
            F.expr(f"coalesce(max({table.key}), 0) AS max_id"),
            _sum_amount(table).alias("amount_total"),
            F.expr(f"{parent_count} AS parents_used"),
        )

    return union_all(map(summarize, LEDGER_TABLES))


def summarize_append(snapshot: Snapshot, load_id: str) -> DataFrame:
    """Summarize existing and appended rows per table. `load_id` must be the latest load."""
    records = get_stage_records(snapshot, load_id)

    def summarize(table: Table) -> DataFrame:
        is_new = f"{table.key} > {records[table.name].keys_after}"
        return snapshot.read(table.name).select(
            F.expr(f"'{table.name}' AS table_name"),
            F.expr(f"count_if(NOT {is_new}) AS rows_before"),
            F.expr(f"count_if({is_new}) AS rows_added"),
            F.expr(f"{records[table.name].rejected}L AS rejected_rows"),
            F.expr(f"coalesce(max({table.key}), 0) AS max_id"),
            _sum_amount(table, is_new).alias("added_amount"),
        )

    return union_all(map(summarize, LEDGER_TABLES))


def summarize_strict_migration(
    snapshot: Snapshot, failure: MigrationError | None
) -> DataFrame:
    """Return the state of each strict migration stage: `committed`, `failed` or `not_run`."""
    row_counts = snapshot.sizes(get_stage_records(snapshot))

    def get_outcome(table: Table) -> tuple:
        if failure and failure.table is table:
            details = (
                failure.faulty_rows,
                failure.first_src_seq,
                table.error_code,
                failure.code,
            )
            return ("failed", 0, *details)
        state = "committed" if table.name in row_counts else "not_run"
        return (state, row_counts.get(table.name, 0), None, None, None, None)

    return create_literal_df(
        snapshot.spark,
        [
            (stage_no, table.name, *get_outcome(table))
            for stage_no, table in enumerate(LEDGER_TABLES, start=1)
        ],
        "stage_no int, stage string, state string, stored_rows bigint, faulty_rows bigint, "
        "first_src_seq bigint, error_code int, run_error_code int",
    )


def _sum_amount(table: Table, condition: str | None = None) -> Column:
    return (
        money_total(table.amount, condition)
        if table.amount
        else F.lit(None).cast(MONEY_TOTAL)
    )
