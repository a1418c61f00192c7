"""Change data capture (CDC) merges and orphan cleanup for the stored invoice table."""

from pyspark.sql import DataFrame

from orderloom.model import CHANGE_ORDER, INVOICES, IS_DELETE
from orderloom.operators.joins import get_latest_per_key, filter_newer_rows
from orderloom.sources.store import Snapshot, Transaction
from orderloom.sources.stored_ledger import record_last_key

VERSIONS_TABLE = INVOICES.versions_name
LAST_CHANGE_COLUMN = "last_change_id"


def purge_orphans(transaction: Transaction) -> None:
    """Delete invoices with a null `order_line_id`."""
    record_last_key(transaction, INVOICES)
    linked_invoices = transaction.read(INVOICES.name).filter(
        "order_line_id IS NOT NULL"
    )
    transaction.replace(INVOICES.name, linked_invoices)


def merge_changes(transaction: Transaction, changes: DataFrame) -> None:
    """Apply each invoice's latest change as either a delete or a full-row upsert.

    `invoices_versions` tracks the last change applied to each invoice, including deletes. Only
    newer changes are applied, so the log can be split into batches, reordered or replayed safely.
    The invoice table itself is neither read nor rewritten.
    """
    key = [INVOICES.key]
    applied_versions = transaction.read_matching(VERSIONS_TABLE, changes, key)
    newer_changes = filter_newer_rows(
        get_latest_per_key(changes, key, CHANGE_ORDER),
        applied_versions,
        key,
        CHANGE_ORDER,
    )
    pending_changes = transaction.upsert(
        VERSIONS_TABLE, newer_changes, key
    ).withColumnRenamed("change_id", LAST_CHANGE_COLUMN)
    transaction.add_column(INVOICES.name, LAST_CHANGE_COLUMN, "long")
    transaction.upsert(INVOICES.name, pending_changes, key, delete_when=IS_DELETE)


def with_last_change(snapshot: Snapshot) -> DataFrame:
    """Return the merged invoices with `last_change_id`, which is null if no change was applied."""
    return snapshot.read(INVOICES.name).select(*INVOICES.columns, LAST_CHANGE_COLUMN)
