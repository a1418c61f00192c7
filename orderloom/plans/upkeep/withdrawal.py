"""Roll back a load from the stored ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderloom.model import LEDGER_TABLES, SUPPLIERS, Table
from orderloom.operators.joins import union_all
from orderloom.plans.migration.runner import get_stage_records
from orderloom.session import run_concurrently
from orderloom.sources.store import Snapshot, Store
from orderloom.sources.stored_ledger import (
    LAST_KEYS_NOTE,
    LOADS_NOTE,
    WITHDRAWN_NOTE,
    record_last_key,
)


class CannotWithdraw(RuntimeError):
    """Raised when deleting a load's rows would not restore the ledger's previous state."""


def withdraw(target: Store, load_id: str) -> None:
    """Delete the rows inserted by a migration from all tables in a single commit.

    Loads must be withdrawn newest first, since a later load may depend on an earlier one's rows.
    Feed loads overwrite rows and cannot be withdrawn. At most the deleted keys are written. The
    load's rejects are retained and its ID stays reserved; withdrawing it again is a no-op.
    """
    transaction = target.begin()
    withdrawn = transaction.notes.setdefault(WITHDRAWN_NOTE, [])
    if load_id in withdrawn:
        return
    active_loads = [
        load for load in transaction.notes.get(LOADS_NOTE, {}) if load not in withdrawn
    ]
    if active_loads[-1:] != [load_id]:
        raise CannotWithdraw(
            f"{load_id!r} is not the newest of the loads {active_loads}"
        )
    stage_records = get_stage_records(transaction, load_id)
    if SUPPLIERS.name not in stage_records:
        raise CannotWithdraw(f"{load_id!r} came from the feed and has overwritten rows")

    def delete_loaded_rows(table: Table) -> None:
        record = stage_records[table.name]
        record_last_key(transaction, table)
        first_key = record.keys_after + 1
        last_key = record.keys_after + record.loaded
        transaction.delete_range(table.name, table.key, first_key, last_key)

    loaded_tables = [table for table in LEDGER_TABLES if table.name in stage_records]
    run_concurrently(
        target.spark, [partial(delete_loaded_rows, table) for table in loaded_tables]
    )
    withdrawn.append(load_id)
    transaction.commit()


def summarize_keys(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, maximum ID, last recorded key and maximum parent ID."""

    def summarize_table(table: Table) -> DataFrame:
        max_parent_sql = (
            f"max({table.parent.key})" if table.parent else "CAST(NULL AS bigint)"
        )
        return snapshot.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(max({table.key}), 0) AS max_id",
            f"{snapshot.notes[LAST_KEYS_NOTE][table.name]}L AS last_key",
            f"{max_parent_sql} AS max_parent_id",
        )

    return union_all(map(summarize_table, LEDGER_TABLES))
