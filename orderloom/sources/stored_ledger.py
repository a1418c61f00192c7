"""Helpers for initializing, clearing and copying the ledger in a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import LEDGER_TABLES, STATUS_LOOKUPS, Table
from orderloom.operators.joins import union_all
from orderloom.operators.numbering import get_max_key
from orderloom.sources.store import Store, Transaction
from orderloom.sources.tables import Ledger, create_literal_df

# The table of rows rejected by migrations, and the commit metadata keys that track each load.
REJECTS_TABLE = "migration_rejects"
LOADS_NOTE = "loads"
WITHDRAWN_NOTE = "withdrawn_loads"
LAST_KEYS_NOTE = "last_keys"
# Tables where feed loads record the ingested entries and the outcome for each order.
LOADED_ENTRIES_TABLE = "loaded_entries"
ORDER_OUTCOMES_TABLE = "order_outcomes"


def build_status_lookup(spark: SparkSession, name: str) -> DataFrame:
    """Build the `order_status` or `invoice_status` lookup table."""
    rows = STATUS_LOOKUPS[name].items()
    return create_literal_df(spark, rows, "status_id bigint, status_name string")


def seed_statuses(transaction: Transaction) -> None:
    """Write any status lookup tables that are missing from the store."""
    missing = [name for name in STATUS_LOOKUPS if name not in transaction]
    transaction.replace_all(
        {name: build_status_lookup(transaction.spark, name) for name in missing}
    )


def clear_ledger(transaction: Transaction) -> None:
    """Drop the four entity tables, their history and load metadata, ready for a new ledger."""
    for table in LEDGER_TABLES:
        transaction.drop(table.name, table.versions_name)
    transaction.drop(REJECTS_TABLE, LOADED_ENTRIES_TABLE, ORDER_OUTCOMES_TABLE)
    for note_key in (LOADS_NOTE, WITHDRAWN_NOTE, LAST_KEYS_NOTE):
        transaction.notes.pop(note_key, None)


def record_last_key(transaction: Transaction, table: Table) -> int:
    """Record and return the highest key ever seen in a table or its changes (at least 0).

    Call this before deleting rows whose versions are not retained.
    """
    names = [name for name in (table.name, table.versions_name) if name in transaction]
    keyed_dfs = [df for df in map(transaction.read, names) if table.key in df.columns]
    last_keys = transaction.notes.setdefault(LAST_KEYS_NOTE, {})
    prev_max = last_keys.get(table.name, 0)
    new_keys = [df[[table.key]].filter(f"{table.key} > {prev_max}") for df in keyed_dfs]
    last_keys[table.name] = max(
        prev_max, get_max_key(union_all(new_keys), table.key) if new_keys else 0
    )
    return last_keys[table.name]


def copy_to_scratch_store(ledger: Ledger, tables: Sequence[Table]) -> Store:
    """Copy ledger tables to a scratch store, so a job can run without modifying the originals."""
    scratch_store = Store.scratch(ledger[tables[0]].sparkSession, "ledger")
    scratch_store.publish({table.name: ledger[table] for table in tables})
    return scratch_store
