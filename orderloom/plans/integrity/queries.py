"""Key and constraint jobs that run on the drafts and the ledger in a data directory."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import (
    INVOICES,
    LEDGER_TABLES,
    LINES,
    MONEY,
    ORDERS,
    STATUS_LOOKUPS,
    SUPPLIERS,
    Table,
)
from orderloom.operators.joins import union_all
from orderloom.operators.numbering import number_rows
from orderloom.plans.integrity import constraints
from orderloom.plans.integrity.loading import (
    Offer,
    load_drafts,
    get_quarantine_table_name,
)
from orderloom.session import run_concurrently
from orderloom.sources.store import Store
from orderloom.sources.stored_ledger import seed_statuses, copy_to_scratch_store
from orderloom.sources.tables import create_literal_df, read_drafts, read_ledger


def _union_draft_results(
    spark: SparkSession, tables: Iterable[Table], job: Callable[[Table], DataFrame]
) -> DataFrame:
    """Run `job` on each draft table and union the results, tagged with `table_name`."""

    def run_job(table: Table) -> DataFrame:
        return job(table).selectExpr(f"'{table.draft_name}' AS table_name", "*")

    return union_all(
        run_concurrently(spark, [partial(run_job, table) for table in tables])
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gapless, deterministic surrogate key and the original id for each draft row."""
    drafts = read_drafts(spark, data_dir)

    def assign_keys(table: Table) -> DataFrame:
        ids = drafts[table].selectExpr("row_id", f"{table.key} AS old_id")
        return number_rows(ids, "row_id", "new_id")

    return _union_draft_results(spark, LEDGER_TABLES, assign_keys)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the drafts."""
    drafts = read_drafts(spark, data_dir)
    return _union_draft_results(
        spark,
        LEDGER_TABLES,
        lambda table: constraints.primary_key_violations(drafts[table], table),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate email addresses among the draft suppliers."""
    suppliers = read_drafts(spark, data_dir).suppliers
    duplicates = constraints.unique_violations(suppliers, SUPPLIERS, "supp_email")
    return duplicates.withColumnRenamed("key_count", "supplier_count")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the drafts."""
    drafts = read_drafts(spark, data_dir)
    tables = filter(constraints.required_checks, LEDGER_TABLES)
    return _union_draft_results(
        spark,
        tables,
        lambda table: constraints.not_null_violations(drafts[table], table),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft rows that reference a nonexistent supplier, order, line or status."""
    drafts = read_drafts(spark, data_dir)
    return _union_draft_results(
        spark,
        (ORDERS, LINES, INVOICES),
        lambda table: constraints.foreign_key_violations(
            drafts[table], table, drafts[table.parent]
        ),
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the drafts that exceed their declared column width."""
    drafts = read_drafts(spark, data_dir)
    return _union_draft_results(
        spark,
        LEDGER_TABLES,
        lambda table: constraints.length_violations(drafts[table], table),
    )


def check_amount_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft amounts that would be rounded or overflow when cast to `MONEY`."""
    drafts = read_drafts(spark, data_dir)
    return _union_draft_results(
        spark,
        (ORDERS, LINES, INVOICES),
        lambda table: constraints.precision_violations(drafts[table], table),
    )


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drafts into typed tables and return the load outcome of each row."""
    target = Store.scratch(spark, "typed-tables")
    load_drafts(read_drafts(spark, data_dir), target)
    snapshot = target.snapshot()

    def read_outcomes(table: Table) -> DataFrame:
        amount_expr = f"CAST({table.amount or 'NULL'} AS {MONEY}) AS stored_amount"
        loaded = snapshot.read(table.name).selectExpr(
            "row_id", "'loaded' AS outcome", amount_expr
        )
        quarantined = snapshot.read(get_quarantine_table_name(table)).select(
            "row_id", "outcome"
        )
        return loaded.unionByName(quarantined, allowMissingColumns=True)

    return _union_draft_results(spark, LEDGER_TABLES, read_outcomes)


def publish_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate overwriting a published ledger and report the row counts visible after each attempt.

    The first attempt submits all draft rows. The second writes only the valid rows but stops after
    two tables without committing. The third writes the same rows and commits.
    """
    target, full_batch = run_concurrently(
        spark,
        [
            lambda: copy_to_scratch_store(read_ledger(spark, data_dir), LEDGER_TABLES),
            lambda: Offer.validate(read_drafts(spark, data_dir)),
        ],
    )
    valid_batch = full_batch.without_failures()

    def summarize_attempt(attempt: int, batch: Offer, published: bool) -> list[tuple]:
        visible_counts = target.snapshot().sizes(table.name for table in LEDGER_TABLES)
        return [
            (
                attempt,
                name,
                batch.passed_rows[name] + batch.failed_rows[name],
                published,
                row_count,
            )
            for name, row_count in visible_counts.items()
        ]

    results = summarize_attempt(1, full_batch, full_batch.publish(target))
    valid_batch.write(target.begin(), LEDGER_TABLES[:2])
    results += summarize_attempt(2, valid_batch, published=False)
    results += summarize_attempt(3, valid_batch, valid_batch.publish(target))
    return create_literal_df(
        spark,
        results,
        "attempt int, table_name string, offered_rows bigint, published boolean, "
        "visible_rows bigint",
    )


def _count_status_usage(
    spark: SparkSession, data_dir: str, *lookup_names: str
) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    target = Store.scratch(spark, "status-lookups")
    with target.begin() as transaction:
        seed_statuses(transaction)

    statuses = union_all(
        target.read(name).selectExpr(f"'{name}' AS lookup_name", "*")
        for name in lookup_names
    )
    status_refs = union_all(
        ledger[table].selectExpr(f"'{name}' AS lookup_name", "status_id")
        for name in lookup_names
        for table in LEDGER_TABLES
        if table.statuses is STATUS_LOOKUPS[name]
    )
    counts = status_refs.groupBy("lookup_name", "status_id").agg(
        F.expr("count(*) AS used_by")
    )
    return statuses.join(counts, ["lookup_name", "status_id"], "left").fillna(
        {"used_by": 0}
    )


def status_lookups_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both status lookup tables and count the ledger rows that use each status."""
    return _count_status_usage(spark, data_dir, *STATUS_LOOKUPS)


def order_status_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded order statuses with the number of orders and lines that use each."""
    return _count_status_usage(spark, data_dir, "order_status")


def invoice_status_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded invoice statuses with the number of invoices that use each."""
    return _count_status_usage(spark, data_dir, "invoice_status")
