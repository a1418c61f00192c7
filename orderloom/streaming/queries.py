"""Run the streaming jobs over all available data in a data directory.

Each run starts from an empty scratch store and returns the final table. To run a job continuously
or resume one, call its `start_` function with your own store, or use the command line.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.store import Snapshot, Store
from orderloom.sources.tables import read_ledger, stream_table
from orderloom.streaming import actions, entries, matching, totals


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Store], StreamingQuery],
) -> Snapshot:
    target = Store.scratch(spark, "stream")
    start_query(stream_table(spark, data_dir, "order_feed"), target).awaitTermination()
    return target.snapshot()


def stream_feed_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed, deduplicated feed entries, with invalid ones flagged as quarantined."""
    return entries.all_entries(
        _run_stream_to_completion(spark, data_dir, entries.start_cleansing)
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's data quality and late-arrival metrics per entry day."""
    return _run_stream_to_completion(spark, data_dir, entries.start_quality).read(
        entries.QUALITY
    )


def stream_new_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register of distinct supplier records seen in the feed."""
    return _run_stream_to_completion(spark, data_dir, entries.start_register).read(
        entries.SUPPLIER_REGISTER_TABLE
    )


def stream_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and totals per supplier and month, with all corrections applied."""
    return _run_stream_to_completion(spark, data_dir, totals.start_totals).read(
        totals.TOTALS
    )


def stream_line_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed lines joined to their headers, keeping lines with no match within a week."""
    return matching.all_lines(
        _run_stream_to_completion(spark, data_dir, matching.start_matching)
    )


def stream_invoice_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's follow-up action after processing all streamed invoice changes."""
    target = Store.scratch(spark, "stream")
    changes = stream_table(spark, data_dir, "invoice_changes")
    actions.start_actions_stream(
        changes, read_ledger(spark, data_dir), target
    ).awaitTermination()
    current_actions = target.read(actions.ACTIONS)
    return current_actions.select(
        "order_id", "action", "invoice_count", "pending_count"
    )
