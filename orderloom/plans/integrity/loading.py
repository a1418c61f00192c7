"""Load unvalidated drafts into the typed tables and publish a ledger atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import LEDGER_TABLES, MONEY, Table
from orderloom.operators.faults import Check, with_faults
from orderloom.operators.joins import lookup
from orderloom.plans.integrity.constraints import (
    reference_checks,
    required_checks,
    width_checks,
    with_parent_flag,
)
from orderloom.sources.store import Store, Transaction
from orderloom.sources.stored_ledger import clear_ledger
from orderloom.sources.tables import Ledger


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table for the rejected draft rows of `table`."""
    return f"{table.draft_name}_quarantine"


def validate_draft(table: Table, drafts: Ledger, loaded: Ledger) -> DataFrame:
    """Cast a draft table to the ledger's types and add `faults` and `outcome` columns.

    A row is `rejected` if it fails a check; this includes every row with a duplicate id or email.
    Otherwise it is `parent_rejected` if its parent is in `drafts` but not in `loaded`.
    """
    df = drafts[table]
    checks = [Check(table.key, "not_null", f"{table.key} IS NULL")]
    for column in [table.key, *(field.name for field in table.fields if field.unique)]:
        flag = f"{column}_repeats"
        duplicates = (
            drafts[table]
            .groupBy(column)
            .agg(F.expr(f"count(*) > 1 AS {flag}"))
            .filter(flag)
        )
        df = lookup(df, duplicates, [column])
        checks.append(Check(column, "unique", flag))
    if table.amount:
        df = df.withColumns(
            {
                "given_amount": F.col(table.amount),
                table.amount: F.col(table.amount).try_cast(MONEY),
            }
        )
        overflow_expr = f"given_amount IS NOT NULL AND {table.amount} IS NULL"
        checks.append(Check(table.amount, "precision", overflow_expr, "given_amount"))
    parent_rejected_expr = "false"
    if table.parent:
        df = with_parent_flag(df, table, drafts[table.parent])
        df = with_parent_flag(df, table, loaded[table.parent], "parent_loaded")
        parent_rejected_expr = "has_parent AND parent_loaded IS NULL"
    checks += required_checks(table) + width_checks(table) + reference_checks(table)
    return with_faults(df, checks).selectExpr(
        "row_id",
        *table.columns,
        "array_compact(faults) AS faults",
        f"""CASE WHEN faults IS NOT NULL THEN 'rejected'
                 WHEN {parent_rejected_expr} THEN 'parent_rejected'
                 ELSE 'loaded' END AS outcome""",
    )


def load_drafts(drafts: Ledger, target: Store) -> None:
    """Overwrite the four tables with the valid draft rows, preserving their ids and `row_id`.

    Parents are loaded first, so the stored tables satisfy every constraint. Rejected rows are
    written to `get_quarantine_table_name(table)` in the same pass and the same commit.
    """
    with target.begin() as transaction:
        clear_ledger(transaction)
        for table in LEDGER_TABLES:
            validated = validate_draft(table, drafts, transaction.ledger())
            quarantine_table = get_quarantine_table_name(table)
            transaction.drop(quarantine_table)
            transaction.append_split(
                validated,
                f"IF(outcome = 'loaded', '{table.name}', '{quarantine_table}')",
                {
                    table.name: ["row_id", *table.columns],
                    quarantine_table: validated.columns,
                },
            )


@dataclass(frozen=True)
class Offer:
    """Validated replacement tables: the valid rows, with passed and failed counts per table."""

    passed: Ledger
    passed_rows: Mapping[str, int]
    failed_rows: Mapping[str, int]

    @classmethod
    def validate(cls, drafts: Ledger) -> Offer:
        """Validate all drafts against every constraint, using a scratch store."""
        scratch_store = Store.scratch(drafts.suppliers.sparkSession, "offer")
        load_drafts(drafts, scratch_store)
        snapshot = scratch_store.snapshot()
        row_counts = snapshot.sizes(snapshot.names)
        return cls(
            snapshot.ledger(),
            {table.name: row_counts[table.name] for table in LEDGER_TABLES},
            {
                table.name: row_counts[get_quarantine_table_name(table)]
                for table in LEDGER_TABLES
            },
        )

    def without_failures(self) -> Offer:
        """Return a copy with the failed counts set to zero, so the valid rows can be published."""
        return Offer(self.passed, self.passed_rows, dict.fromkeys(self.failed_rows, 0))

    def write(
        self, transaction: Transaction, tables: Sequence[Table] = LEDGER_TABLES
    ) -> None:
        """Overwrite `tables` with their valid rows. Readers see no changes until the commit."""
        transaction.replace_all(
            {table.name: self.passed[table].select(table.columns) for table in tables}
        )

    def publish(self, target: Store) -> bool:
        """Atomically overwrite all four tables unless any row failed. Return True if published."""
        if any(self.failed_rows.values()):
            return False
        with target.begin() as transaction:
            clear_ledger(transaction)
            self.write(transaction)
        return True
