"""Queries that run each migration mode on the staging table in a data directory.

Each run writes to a scratch store and reads its result back from there. To persist the tables,
call `orderloom.plans.migration.runner` with your own store, or use the command line.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import (
    INVOICES,
    LEDGER_TABLES,
    LINES,
    ORDERS,
    SUPPLIERS,
    SUPPLIER_VALUE_COLUMNS,
    Table,
)
from orderloom.operators.joins import union_all
from orderloom.plans.migration import accounts, runner
from orderloom.plans.migration.causes import summarize_root_causes
from orderloom.plans.migration.extracts import dry_run_each_extract
from orderloom.plans.reports.orders import sort_by_date_desc
from orderloom.sources.store import Snapshot, Store
from orderloom.sources.stored_ledger import copy_to_scratch_store
from orderloom.sources.tables import read_ledger, read_staging


def _run_migration(
    spark: SparkSession, data_dir: str, through: Table = INVOICES
) -> Snapshot:
    target = Store.scratch(spark, "migration")
    runner.migrate(read_staging(spark, data_dir), target, through)
    return target.snapshot()


def migrate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate deduplicated suppliers, with cleansed phone numbers and keys in source order."""
    suppliers = _run_migration(spark, data_dir, SUPPLIERS).read(SUPPLIERS.name)
    return suppliers.selectExpr(
        "supplier_id", "src_seq AS first_src_seq", *SUPPLIER_VALUE_COLUMNS
    )


def migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staging headers to typed orders, with status, supplier and keys in source order."""
    return _run_migration(spark, data_dir, ORDERS).read(ORDERS.name)


def migrate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staging lines to typed order lines, joined to their orders by reference prefix."""
    return _run_migration(spark, data_dir, LINES).read(LINES.name)


def migrate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an invoice per row that matches a line reference, linked to the latest such line."""
    return _run_migration(spark, data_dir).read(INVOICES.name)


def migration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation error of the rejected rows with stage, error code, column and rule."""
    rejects = _run_migration(spark, data_dir).read(runner.REJECTS_TABLE)
    return rejects.select(
        "stage", "src_seq", "column_name", "error_code", "rule", "detail"
    )


def rejection_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root causes to fix in staging, with rejected order and line counts for each."""
    rejects = _run_migration(spark, data_dir, LINES).read(runner.REJECTS_TABLE)
    return summarize_root_causes(read_staging(spark, data_dir), rejects)


def migrate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all of staging into the six tables and return control totals."""
    return accounts.summarize_load(_run_migration(spark, data_dir))


def migrate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staging, write the three reports and return the order summary."""
    target = Store.scratch(spark, "application")
    runner.migrate_and_report(read_staging(spark, data_dir), target)
    snapshot = target.snapshot()
    # The report's files are sorted by date, but a scan does not preserve file order.
    dates = snapshot.read(ORDERS.name).select("order_id", "order_date")
    return sort_by_date_desc(
        snapshot.read("order_summary").join(dates, "order_id")
    ).drop("order_date")


def migrate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate in strict (fail-fast) mode and report which stages committed and which failed."""
    target = Store.scratch(spark, "strict-migration")
    try:
        runner.migrate_in_stages(read_staging(spark, data_dir), target, strict=True)
    except runner.MigrationError as failure:
        return accounts.summarize_strict_migration(target.snapshot(), failure)
    return accounts.summarize_strict_migration(target.snapshot(), None)


def migrate_each_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which extracts would load cleanly in isolation and where the others would fail."""
    return dry_run_each_extract(read_staging(spark, data_dir))


def migrate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop with the lines written but not committed, then resume."""
    staging = read_staging(spark, data_dir)
    target = Store.scratch(spark, "restarted-migration")
    for table, transaction in runner.write_pending_stages(staging, target):
        if table is LINES:
            break
        transaction.commit()

    reopened = Store(spark, target.folder.path)
    runner.migrate_in_stages(staging, reopened)
    return accounts.summarize_attempts(reopened.snapshot())


def migrate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staging to a copy of the existing ledger and summarize the added rows."""
    target = copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES)
    load_id = "order_staging"
    runner.migrate_append(read_staging(spark, data_dir), target, load_id)
    return accounts.summarize_append(target.snapshot(), load_id)


def publish_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a published ledger in strict mode and return the row counts visible to readers.

    A single validation error in any stage leaves all four published tables unchanged.
    """
    target = copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES)
    previous_version = target.snapshot().version
    with suppress(runner.MigrationError):
        runner.migrate(read_staging(spark, data_dir), target, strict=True)
    snapshot = target.snapshot()
    return union_all(
        snapshot.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"{snapshot.version > previous_version} AS published",
            "count(*) AS visible_rows",
        )
        for table in LEDGER_TABLES
    )
