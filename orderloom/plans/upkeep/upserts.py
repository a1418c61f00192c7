"""Upsert the raw order feed into the stored suppliers and orders.

The feed may arrive in batches. The last applied entry is tracked per supplier name or order
reference, so older, late-arriving entries are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import supplier_columns
from orderloom.model import ENTRY_ORDER, ORDERS, SUPPLIERS, Table
from orderloom.operators.faults import with_faults
from orderloom.operators.joins import get_latest_per_key, lookup, filter_newer_rows
from orderloom.operators.numbering import get_max_key, number_rows, get_max_abs
from orderloom.plans.migration.stages import SUPPLIER_CHECKS, screen_orders
from orderloom.session import run_concurrently
from orderloom.sources.scratch import cached, materialize
from orderloom.sources.store import Transaction

_FAULTS_AS_TEXT = """array_join(
    transform(faults, fault -> concat(fault.column_name, ': ', fault.rule)), ', '
)"""


def get_rejected_entries_table_name(table: Table) -> str:
    """Return the name of the table that stores rejected feed entries for `table`."""
    return f"{table.name}_refused_entries"


def upsert_orders(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid header for each `order_ref`, updating all orders that match it.

    Returns the `order_id` and `outcome` of the rows that changed.
    """
    validated = screen_orders(feed, transaction.read(SUPPLIERS.name)).selectExpr(
        *ENTRY_ORDER,
        *ORDERS.columns[1:],
        f"IF(dropped, 'status_id: unknown_status', {_FAULTS_AS_TEXT}) AS reason",
    )
    with cached(validated):
        versions = get_latest_per_key(
            validated.filter("reason IS NULL"), ["order_ref"], ENTRY_ORDER
        )
        rejected = validated.filter("reason IS NOT NULL")
        return _apply_upsert(transaction, ORDERS, "order_ref", versions, rejected)


def upsert_suppliers(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid entry for each supplier name.

    A version is rejected if its name is ambiguous, or if its email belongs to a stored supplier
    with a different name or to a version with a lower `entry_id`. Returns the `supplier_id`
    and `outcome` of the rows that changed.
    """
    incoming = feed.select(*ENTRY_ORDER, *supplier_columns())
    entries = with_faults(incoming, SUPPLIER_CHECKS).selectExpr(
        *incoming.columns, f"{_FAULTS_AS_TEXT} AS reason"
    )
    valid_entries = entries.filter("reason IS NULL").drop("reason")
    latest = get_latest_per_key(valid_entries, ["supplier_name"], ENTRY_ORDER)
    checked = _check_against_stored(latest, transaction.read(SUPPLIERS.name))
    validated = _check_within_batch(materialize(checked, "supplier-versions"))
    rejected = entries.unionByName(validated).filter("reason IS NOT NULL")
    versions = validated.filter("reason IS NULL")
    return _apply_upsert(transaction, SUPPLIERS, "supplier_name", versions, rejected)


def _check_against_stored(versions: DataFrame, existing: DataFrame) -> DataFrame:
    name_flags = existing.groupBy("supplier_name").agg(
        F.expr("count(*) > 1 AS ambiguous")
    )
    email_owners = existing.groupBy("supp_email").agg(
        F.expr("min(supplier_name) AS first_holder"),
        F.expr("max(supplier_name) AS last_holder"),
    )
    flagged = versions.join(name_flags.filter("ambiguous"), "supplier_name", "left")
    return lookup(flagged, email_owners, ["supp_email"]).selectExpr(
        *versions.columns,
        """CASE
            WHEN ambiguous THEN 'supplier_name: ambiguous_lookup'
            WHEN first_holder <> supplier_name OR last_holder <> supplier_name
                THEN 'supp_email: unique'
        END AS reason""",
    )


def _check_within_batch(versions: DataFrame) -> DataFrame:
    duplicate_emails = (
        versions.filter("reason IS NULL")
        .groupBy("supp_email")
        .agg(
            F.expr("min(entry_id) AS first_claim"), F.expr("count(*) > 1 AS contested")
        )
        .filter("contested")
    )
    reason_expr = (
        "coalesce(reason, IF(entry_id > first_claim, 'supp_email: unique', NULL))"
    )
    checked = lookup(versions, duplicate_emails, ["supp_email"]).withColumn(
        "reason", F.expr(reason_expr)
    )
    return checked.select(versions.columns)


def _apply_upsert(
    transaction: Transaction,
    table: Table,
    merge_key: str,
    versions: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """Upsert `versions` and concurrently write the deduplicated rejected entries."""

    def write_changes() -> DataFrame:
        applied_versions = transaction.read_matching(
            table.versions_name, versions, [merge_key]
        )
        newer_versions = filter_newer_rows(
            versions.drop("reason"), applied_versions, [merge_key], ENTRY_ORDER
        )
        pending_versions = transaction.upsert(
            table.versions_name, newer_versions, [merge_key]
        )
        changes = _changes(
            transaction.read(table.name), table, merge_key, pending_versions
        )
        transaction.upsert(table.name, changes, [table.key])
        return changes.select(table.key, "outcome")

    def write_rejects() -> None:
        entries = rejected.distinct().withColumn("stage", F.lit(table.name))
        transaction.upsert(
            get_rejected_entries_table_name(table), entries, ["entry_id"]
        )

    return run_concurrently(transaction.spark, [write_changes, write_rejects])[0]


def _changes(
    existing: DataFrame, table: Table, merge_key: str, versions: DataFrame
) -> DataFrame:
    """Return updates for changed rows and inserts, with surrogate keys, for unmatched versions."""
    value_columns = [column for column in table.columns[1:] if column != merge_key]
    value_struct = f"struct({', '.join(value_columns)})"
    updated = (
        lookup(
            existing,
            versions.selectExpr(merge_key, f"{value_struct} AS offered"),
            [merge_key],
            "inner",
        )
        .filter(f"{value_struct} IS DISTINCT FROM offered")
        .drop(*value_columns)
        .selectExpr("* EXCEPT (offered)", "offered.*", "'updated' AS outcome")
    )
    unmatched = versions.join(
        existing.select(merge_key).distinct(), merge_key, "left_anti"
    )
    new_rows = unmatched.selectExpr(
        "entry_id", merge_key, *value_columns, "'inserted' AS outcome"
    )
    inserted = number_rows(
        new_rows,
        "entry_id",
        table.key,
        get_max_key(existing, table.key),
        get_max_abs(versions, "entry_id"),
    )
    changes = updated.unionByName(inserted.drop("entry_id"), allowMissingColumns=True)
    return materialize(changes, f"{table.name}-changes")
