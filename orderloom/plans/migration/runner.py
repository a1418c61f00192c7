"""Run the migration against a store: as an atomic overwrite, an append, or stage by stage.

Each stage scans only the staging columns it needs, once, and looks up parent keys in the table
written by the previous stage. This keeps query plans short and limits recomputation after an
executor failure to part of one stage. Stored rows retain their source `src_seq`. Load metadata
is committed together with the tables, so a retry can tell which stages are still pending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import (
    INVOICES,
    LEDGER_TABLES,
    LINES,
    MIGRATION_ERROR_CODE,
    ORDERS,
    REPORTING_PERIOD,
    SUPPLIERS,
    Period,
    Table,
)
from orderloom.operators.faults import explode_faults
from orderloom.operators.numbering import get_max_key, number_rows
from orderloom.plans.migration import stages
from orderloom.plans.reports.publishing import write_reports
from orderloom.session import run_concurrently
from orderloom.sources.scratch import cached
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.sources.stored_ledger import (
    LAST_KEYS_NOTE,
    LOADS_NOTE,
    REJECTS_TABLE,
    clear_ledger,
    record_last_key,
    seed_statuses,
)

FIRST_LOAD = "initial"

_CHILD_STAGES = {
    ORDERS: stages.screen_orders,
    LINES: stages.screen_lines,
    INVOICES: stages.screen_invoices,
}


@dataclass(frozen=True)
class StageRecord:
    """Row counts, key offset and attempt number of a completed stage."""

    loaded: int
    rejected: int
    dropped: int
    keys_after: int
    attempt: int


class MigrationError(RuntimeError):
    """Raised when a strict migration finds invalid rows in the stage that loads `table`."""

    code = MIGRATION_ERROR_CODE

    def __init__(self, table: Table, faulty_rows: int, first_src_seq: int):
        super().__init__(
            f"{self.code}: migration stopped. {table.error_code}: {faulty_rows} rows cannot be "
            f"loaded into {table.name}, the first at src_seq {first_src_seq}"
        )
        self.table = table
        self.faulty_rows = faulty_rows
        self.first_src_seq = first_src_seq


def migrate(
    staging: DataFrame, target: Store, through: Table = INVOICES, strict: bool = False
) -> None:
    """Overwrite the target's ledger with the data in `staging`, quarantining invalid rows.

    The two lookup tables, the entity tables up to `through` and `migration_rejects` are committed
    atomically. The run is idempotent, including the generated keys. With `strict`, an invalid row
    raises `MigrationError` and leaves the target unchanged.
    """
    with target.begin() as transaction:
        _replace_ledger(staging, transaction, through, strict)


def migrate_and_report(
    staging: DataFrame, target: Store, period: Period = REPORTING_PERIOD
) -> None:
    """Overwrite the ledger like `migrate` and write its three reports in the same commit."""
    with target.begin() as transaction:
        _replace_ledger(staging, transaction)
        write_reports(transaction, period)


def migrate_append(
    staging: DataFrame,
    target: Store,
    load_id: str,
    strict: bool = False,
    reuse_keys: bool = True,
) -> None:
    """Append `staging` to the target's ledger in one commit, unless `load_id` is already loaded.

    Existing suppliers are reused, lookups cover both existing and new rows, and keys continue from
    the maximum stored key. Without `reuse_keys` they continue from the high-water mark, so the key
    of a deleted row is never reassigned. Existing rows are not rewritten.
    """
    transaction = target.begin()
    pending_tables = _get_pending_tables(transaction, load_id)
    for table in pending_tables:
        load_stage(
            table, staging, transaction, load_id, strict=strict, reuse_keys=reuse_keys
        )
    if pending_tables:
        transaction.commit()


def migrate_in_stages(
    staging: DataFrame, target: Store, load_id: str = FIRST_LOAD, strict: bool = False
) -> None:
    """Append `staging` with one commit per stage, resuming after the load's last committed stage.

    With `strict`, the first stage that has an invalid row writes nothing and raises
    `MigrationError`.
    """
    for _, transaction in write_pending_stages(staging, target, load_id, strict):
        transaction.commit()


def write_pending_stages(
    staging: DataFrame, target: Store, load_id: str = FIRST_LOAD, strict: bool = False
) -> Iterator[tuple[Table, Transaction]]:
    """Write and yield each pending stage. The caller must commit it before requesting the next."""
    snapshot = target.snapshot()
    attempts = [
        record.attempt for record in get_stage_records(snapshot, load_id).values()
    ]
    for table in _get_pending_tables(snapshot, load_id):
        transaction = target.begin()
        load_stage(
            table, staging, transaction, load_id, max(attempts, default=0) + 1, strict
        )
        yield table, transaction


def get_stage_records(
    snapshot: Snapshot, load_id: str = FIRST_LOAD
) -> dict[str, StageRecord]:
    """Return the records of a load's committed stages, keyed by table name."""
    load_metadata = snapshot.notes.get(LOADS_NOTE, {}).get(load_id, {})
    return {name: StageRecord(**record) for name, record in load_metadata.items()}


def _replace_ledger(
    staging: DataFrame,
    transaction: Transaction,
    through: Table = INVOICES,
    strict: bool = False,
) -> None:
    clear_ledger(transaction)
    for table in LEDGER_TABLES[: LEDGER_TABLES.index(through) + 1]:
        load_stage(table, staging, transaction, FIRST_LOAD, strict=strict)


def _get_pending_tables(snapshot: Snapshot, load_id: str) -> list[Table]:
    return [
        table
        for table in LEDGER_TABLES
        if table.name not in get_stage_records(snapshot, load_id)
    ]


def _validate_stage(table: Table, staging: DataFrame, snapshot: Snapshot) -> DataFrame:
    if table is SUPPLIERS:
        existing_suppliers = (
            snapshot.read(table.name) if table.name in snapshot else None
        )
        return stages.validate_suppliers(
            stages.supplier_candidates(staging), existing_suppliers
        )
    return _CHILD_STAGES[table](staging, snapshot.read(table.parent.name))


def load_stage(
    table: Table,
    staging: DataFrame,
    transaction: Transaction,
    load_id: str,
    attempt: int = 1,
    strict: bool = False,
    reuse_keys: bool = True,
) -> None:
    """Validate one stage, then append valid rows to `table` and errors to the rejects table."""
    value_columns = table.columns[1:]
    validated = _validate_stage(table, staging, transaction).select(
        "src_seq", *value_columns, "faults", "dropped"
    )
    with cached(validated):
        stats = validated.selectExpr(
            f"count_if({stages.IS_LOADABLE}) AS loaded",
            "count(faults) AS rejected",
            "count_if(dropped) AS dropped",
            "min(src_seq) FILTER (WHERE faults IS NOT NULL) AS first_rejected",
            "coalesce(min(src_seq), 0) AS lowest",
            "coalesce(max(src_seq), 0) AS highest",
        ).first()
        if strict and stats.rejected:
            raise MigrationError(table, stats.rejected, stats.first_rejected)

        key_offset = _allocate_keys(transaction, table, stats.loaded, reuse_keys)
        valid_rows = number_rows(
            validated.filter(stages.IS_LOADABLE).select("src_seq", *value_columns),
            "src_seq",
            table.key,
            after=key_offset,
            reach=max(-stats.lowest, stats.highest),
        ).select("src_seq", *table.columns)
        rejects = explode_faults(
            validated,
            f"'{table.name}' AS stage",
            f"{table.error_code} AS error_code",
            "src_seq",
            f"to_json(struct({', '.join(value_columns)})) AS record",
        ).withColumn("load_id", F.lit(load_id))
        run_concurrently(
            transaction.spark,
            [
                lambda: transaction.append_after(
                    table.name, valid_rows, table.key, key_offset
                ),
                lambda: transaction.append(REJECTS_TABLE, rejects.hint("rebalance")),
                lambda: seed_statuses(transaction),
            ],
        )
    record = StageRecord(
        stats.loaded, stats.rejected, stats.dropped, key_offset, attempt
    )
    load_metadata = transaction.notes.setdefault(LOADS_NOTE, {}).setdefault(load_id, {})
    load_metadata[table.name] = asdict(record)


def _allocate_keys(
    transaction: Transaction, table: Table, count: int, reuse_keys: bool
) -> int:
    """Allocate keys for `count` new rows and return the offset that numbering starts after."""
    if reuse_keys:
        is_new_table = table.name not in transaction
        return (
            0 if is_new_table else get_max_key(transaction.read(table.name), table.key)
        )
    last_key = record_last_key(transaction, table)
    transaction.notes[LAST_KEYS_NOTE][table.name] += count
    return last_key
