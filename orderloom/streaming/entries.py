"""Per-entry streaming jobs: cleansing, data quality metrics and the supplier register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import LOOK_ALIKE_LETTERS, clean_amount, is_overflow
from orderloom.functions.contacts import first_phone, second_phone, supplier_columns
from orderloom.functions.dates import clean_date, invalid_date
from orderloom.functions.references import HEADER, LINE, row_kind
from orderloom.functions.text import is_filled
from orderloom.model import SUPPLIER_VALUE_COLUMNS, RAW_AMOUNT_COLUMNS, RAW_DATE_COLUMNS
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.streaming.increments import add_to_totals, first_arrivals
from orderloom.streaming.sink import start_job

CLEAN_ENTRIES = "feed_entries"
QUARANTINED_ENTRIES = "feed_quarantine"
QUALITY = "feed_quality"
COUNTED_ENTRIES = "counted_entries"
SUPPLIER_REGISTER_TABLE = "supplier_register"

LATE_AFTER_HOURS = 24


def cleanse_entries(feed: DataFrame) -> DataFrame:
    """Parse feed entries into typed columns, marking invalid rows `quarantined` with a `reason`."""
    raw_amount_sql = f"""CASE row_kind
        WHEN '{HEADER}' THEN order_total_amount WHEN '{LINE}' THEN order_line_amount END"""
    parsed = (
        feed.withColumn("row_kind", row_kind("order_ref"))
        .withColumn("own_amount", F.expr(raw_amount_sql))
        .select(
            "entry_id",
            "row_kind",
            "order_ref",
            "supplier_name",
            first_phone("supp_contact_number").alias("supp_contact_1"),
            second_phone("supp_contact_number").alias("supp_contact_2"),
            clean_date("order_date").alias("order_date"),
            clean_amount("own_amount").alias("amount"),
            clean_date("invoice_date").alias("invoice_date"),
            clean_amount("invoice_amount").alias("invoice_amount"),
            F.expr("invoice_date AS typed_date"),
            F.expr("invoice_amount AS typed_amount"),
        )
    )
    reason_sql = f"""CASE
        WHEN amount IS NULL THEN 'no amount'
        WHEN row_kind = '{HEADER}' AND order_date IS NULL THEN 'no order date'
        WHEN {invalid_date("typed_date", "invoice_date")}
            THEN 'invalid invoice date: ' || typed_date
        WHEN {is_overflow("typed_amount", "invoice_amount")}
            THEN 'invoice amount too large: ' || typed_amount
    END"""
    validated = parsed.withColumn("reason", F.expr(reason_sql)).drop(
        "typed_date", "typed_amount"
    )
    return validated.selectExpr("*", "reason IS NOT NULL AS quarantined")


def start_cleansing(
    feed: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Cleanse and deduplicate entries, then append them to `feed_entries` or `feed_quarantine`."""

    def append_batch(transaction: Transaction, batch: DataFrame) -> None:
        tables = {
            CLEAN_ENTRIES: batch.drop("reason").columns,
            QUARANTINED_ENTRIES: batch.columns,
        }
        destination_sql = f"IF(quarantined, '{QUARANTINED_ENTRIES}', '{CLEAN_ENTRIES}')"
        with first_arrivals(batch, transaction, *tables) as new_entries:
            transaction.append_split(new_entries, destination_sql, tables)

    return start_job(
        "cleansing", cleanse_entries(feed), target, append_batch, interval=interval
    )


def all_entries(stored: Snapshot) -> DataFrame:
    """Return the union of the clean and quarantined entries."""
    return stored.read(CLEAN_ENTRIES).unionByName(
        stored.read(QUARANTINED_ENTRIES).drop("reason")
    )


def compute_quality_flags(feed: DataFrame) -> DataFrame:
    """Compute per-entry 0/1 flags for the daily counts of total, late, repaired and bad entries."""
    parsed = feed.withColumns(
        {f"{name}_value": clean_amount(name) for name in RAW_AMOUNT_COLUMNS}
        | {f"{name}_value": clean_date(name) for name in RAW_DATE_COLUMNS}
    )

    def any_unparseable_sql(columns: list[str]) -> str:
        return " OR ".join(
            f"{name}_value IS NULL AND {is_filled.sql(name)}" for name in columns
        )

    flags = {
        "entry_count": "true",
        "late_entries": f"received_at > entered_at + INTERVAL {LATE_AFTER_HOURS} HOURS",
        "repaired_entries": " OR ".join(
            f"{name}_value IS NOT NULL AND {name} RLIKE '[{LOOK_ALIKE_LETTERS}]'"
            for name in RAW_AMOUNT_COLUMNS
        ),
        "bad_amount_entries": any_unparseable_sql(RAW_AMOUNT_COLUMNS),
        "bad_date_entries": any_unparseable_sql(RAW_DATE_COLUMNS),
    }
    return parsed.selectExpr(
        "entry_id",
        "CAST(entered_at AS date) AS entry_day",
        *(f"IF({condition}, 1L, 0L) AS {name}" for name, condition in flags.items()),
    )


def start_quality(
    feed: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Update `feed_quality` incrementally. Late entries update the row for their `entry_day`."""

    def update_metrics(transaction: Transaction, batch: DataFrame) -> None:
        with first_arrivals(batch, transaction, COUNTED_ENTRIES) as new_entries:
            appended = transaction.append(COUNTED_ENTRIES, new_entries)
        add_to_totals(transaction, QUALITY, appended.drop("entry_id"), ["entry_day"])

    return start_job(
        "quality",
        compute_quality_flags(feed),
        target,
        update_metrics,
        interval=interval,
    )


def get_distinct_suppliers(feed: DataFrame) -> DataFrame:
    """Return the distinct supplier records with their first and last entry timestamps.

    Duplicate entries do not affect min and max aggregates, so no deduplication is needed.
    """
    return (
        feed.filter("supplier_name IS NOT NULL")
        .select("entry_id", "entered_at", *supplier_columns())
        .groupBy(*SUPPLIER_VALUE_COLUMNS)
        .agg(
            F.expr("min(entry_id) AS first_entry_id"),
            F.expr("min(entered_at) AS first_seen"),
            F.expr("max(entered_at) AS last_seen"),
        )
        .select("first_entry_id", *SUPPLIER_VALUE_COLUMNS, "first_seen", "last_seen")
    )


def start_register(
    feed: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Update `supplier_register` incrementally, upserting only the records in each micro-batch."""

    def upsert_batch(transaction: Transaction, suppliers: DataFrame) -> None:
        transaction.upsert(SUPPLIER_REGISTER_TABLE, suppliers, SUPPLIER_VALUE_COLUMNS)

    return start_job(
        "register",
        get_distinct_suppliers(feed),
        target,
        upsert_batch,
        "update",
        interval,
    )
