"""Incremental order counts and totals per supplier and month, with support for corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import clean_amount
from orderloom.functions.dates import clean_date
from orderloom.functions.references import is_header
from orderloom.functions.totals import money_or_zero
from orderloom.model import ENTRY_ORDER, ORDER_STATUSES
from orderloom.operators.joins import get_latest_per_key, filter_newer_rows
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.increments import add_to_totals
from orderloom.streaming.sink import start_job

TOTALS = "supplier_totals"
COUNTED_HEADERS = "counted_headers"

_GROUP_KEYS = ["supplier_name", "order_month"]


def get_valid_headers(feed: DataFrame) -> DataFrame:
    """Return the headers that have a known status, a supplier name, and a valid date and total."""
    return (
        feed.filter(
            is_header("order_ref")
            & F.col("order_status").isin(*ORDER_STATUSES.values())
        )
        .select(
            "order_ref",
            *ENTRY_ORDER,
            "supplier_name",
            F.trunc(clean_date("order_date"), "month").alias("order_month"),
            clean_amount("order_total_amount").alias("amount"),
        )
        .dropna()
    )


def apply_headers(transaction: Transaction, headers: DataFrame) -> None:
    """Add the latest header per order reference to the totals, retracting superseded versions.

    A correction may move an order to another supplier or month, and Spark's streaming aggregations
    do not support retractions. So `counted_headers` stores the current version of each reference.
    """
    existing = transaction.read_matching(COUNTED_HEADERS, headers, ["order_ref"])
    latest_in_batch = get_latest_per_key(headers, ["order_ref"], ENTRY_ORDER)
    updates = filter_newer_rows(latest_in_batch, existing, ["order_ref"], ENTRY_ORDER)
    upserted = transaction.upsert(COUNTED_HEADERS, updates, ["order_ref"])
    superseded = existing.join(upserted, "order_ref", "semi")
    deltas = _to_signed_deltas(upserted, +1).union(_to_signed_deltas(superseded, -1))
    add_to_totals(
        transaction, TOTALS, deltas, _GROUP_KEYS, delete_when="order_count = 0"
    )


def _to_signed_deltas(headers: DataFrame, sign: int) -> DataFrame:
    signed_amount = money_or_zero(f"{sign} * amount").alias("order_total")
    return headers.select(
        *_GROUP_KEYS, F.expr(f"{sign}L AS order_count"), signed_amount
    )


def start_totals(
    feed: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Update `supplier_totals` incrementally as headers and their corrections arrive."""
    return start_job(
        "totals", get_valid_headers(feed), target, apply_headers, interval=interval
    )
