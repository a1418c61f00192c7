"""Join streamed order lines to their headers, regardless of arrival order.

Spark's stream-stream outer join requires a watermark, drops late data, and emits an unmatched
line only after the watermark has passed it. Here previously seen lines and headers are persisted
in tables, so arbitrarily late headers still match and unmatched lines are visible immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.references import header_ref, is_header
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.streaming.increments import first_arrivals
from orderloom.streaming.sink import start_job

SEEN_LINES = "seen_lines"
SEEN_HEADERS = "seen_headers"
PAIRS = "line_header_pairs"
WAITING_LINES = "waiting_lines"

MATCH_WITHIN_DAYS = 7

_LINE_COLUMNS = [
    "entry_id AS line_entry_id",
    "order_ref AS order_line_ref",
    "entered_at AS line_entered_at",
]


def join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, days: int = MATCH_WITHIN_DAYS
) -> DataFrame:
    """Join each line to every header with a matching reference entered within `days` days of it.

    The join key includes a time bucket, and each header is replicated to its own bucket and both
    adjacent ones. This avoids a full Cartesian product for a reference that is in use for years.
    """
    bucket_sql = f"unix_date(CAST(entered_at AS date)) div {days}"
    replicated_headers = headers.selectExpr(
        "order_ref AS header_ref",
        f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS bucket",
        "entry_id AS header_entry_id",
        "entered_at AS header_entered_at",
    )
    return (
        lines.selectExpr(
            f"{header_ref.sql('order_ref')} header_ref",
            f"{bucket_sql} bucket",
            *_LINE_COLUMNS,
        )
        .join(replicated_headers, ["header_ref", "bucket"])
        .filter(f"abs(line_entered_at - header_entered_at) <= INTERVAL {days} DAYS")
        .select(
            "line_entry_id",
            "header_entry_id",
            "order_line_ref",
            "line_entered_at",
            "header_entered_at",
        )
    )


def apply_entries(
    transaction: Transaction, batch: DataFrame, days: int = MATCH_WITHIN_DAYS
) -> None:
    """Store new entries, append the resulting line-header pairs, and update the unmatched lines."""
    tables = dict.fromkeys([SEEN_LINES, SEEN_HEADERS], batch.columns)
    old_lines, old_headers = (
        transaction.read_or_empty(name, like=batch) for name in tables
    )
    destination_sql = (
        f"IF({is_header.sql('order_ref')}, '{SEEN_HEADERS}', '{SEEN_LINES}')"
    )
    with first_arrivals(batch, transaction, *tables) as new_entries:
        new_lines, new_headers = transaction.append_split(
            new_entries, destination_sql, tables
        ).values()

    window_filter = _match_window_filter_sql(new_lines.union(new_headers), days)
    candidate_headers = new_headers.union(old_headers.filter(window_filter))
    new_pairs = join_lines_to_headers(new_lines, candidate_headers, days).union(
        join_lines_to_headers(old_lines.filter(window_filter), new_headers, days)
    )
    matched_ids = (
        transaction.append(PAIRS, new_pairs).select("line_entry_id").distinct()
    )

    # Write only the changes: insert new unmatched lines and delete old lines that now match.
    incoming = new_lines.selectExpr(*_LINE_COLUMNS)
    joined = incoming.join(
        matched_ids.selectExpr("*", "true AS matched"), "line_entry_id", "full"
    )
    is_old_line = "order_line_ref IS NULL"
    changes = joined.filter(f"matched IS NULL OR {is_old_line}").drop("matched")
    transaction.upsert(
        WAITING_LINES, changes, ["line_entry_id"], delete_when=is_old_line
    )


def _match_window_filter_sql(entries: DataFrame, days: int) -> str:
    """Build a predicate for the entries' match window, so scans can skip files outside it."""
    min_date, max_date = entries.selectExpr(
        "date(min(entered_at))", "date(max(entered_at))"
    ).first()
    if min_date is None:
        return "false"
    return f"""entered_at BETWEEN TIMESTAMP_NTZ '{min_date}' - INTERVAL {days} DAYS
                              AND TIMESTAMP_NTZ '{max_date}' + INTERVAL {days + 1} DAYS"""


def start_matching(
    feed: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Update `line_header_pairs` and `waiting_lines` incrementally."""
    lines_and_headers = feed.filter(header_ref("order_ref").isNotNull())
    entries = lines_and_headers.select("entry_id", "order_ref", "entered_at")
    return start_job("matching", entries, target, apply_entries, interval=interval)


def all_lines(stored: Snapshot) -> DataFrame:
    """Return all line-header pairs, plus the unmatched lines with null header columns."""
    return stored.read(PAIRS).unionByName(
        stored.read(WAITING_LINES), allowMissingColumns=True
    )
