"""Batch DuckDB queries that compute the streaming jobs' final results from the input tables."""

from orderloom.functions.duckdb_sql import (
    FEED,
    CLEANSED_SUPPLIER_COLUMNS,
    ORDER_STATUS_ID,
    ROW_KIND,
    amount,
    day,
    is_filled,
    is_invalid_date,
    is_overflow,
    phone,
    total,
)
from orderloom.plans.reports.duckdb_sql import ACTION
from orderloom.plans.upkeep.duckdb_sql import MERGE_INVOICE_CHANGES

STREAM_FEED_CLEANSE = f"""
SELECT entry_id, {ROW_KIND} AS row_kind, order_ref, supplier_name,
       {phone(1)} AS supp_contact_1, {phone(2)} AS supp_contact_2,
       {day("f.order_date")} AS order_date,
       CASE row_kind WHEN 'header' THEN {amount("order_total_amount")}
                     WHEN 'line' THEN {amount("order_line_amount")} END AS amount,
       {day("f.invoice_date")} AS invoice_date, {amount("f.invoice_amount")} AS invoice_amount,
       amount IS NULL OR (row_kind = 'header' AND {day("f.order_date")} IS NULL)
           OR {is_invalid_date("f.invoice_date")} OR {is_overflow("f.invoice_amount")} AS quarantined
FROM {FEED} f
"""

_AMOUNTS = ["order_total_amount", "order_line_amount", "invoice_amount"]
_REPAIRED = " OR ".join(
    f"{amount(a)} IS NOT NULL AND {a} GLOB '*[sSlIoO]*'" for a in _AMOUNTS
)
_BAD_AMOUNT = " OR ".join(f"{amount(a)} IS NULL AND {is_filled(a)}" for a in _AMOUNTS)

STREAM_FEED_QUALITY = f"""
SELECT entered_at::DATE AS entry_day, count(*) AS entry_count,
       count(*) FILTER (WHERE received_at - entered_at > INTERVAL 24 HOUR) AS late_entries,
       count(*) FILTER (WHERE {_REPAIRED}) AS repaired_entries,
       count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount_entries,
       count(*) FILTER (WHERE {is_invalid_date("order_date")} OR {is_invalid_date("invoice_date")})
           AS bad_date_entries
FROM {FEED} GROUP BY entry_day
"""

STREAM_NEW_SUPPLIERS = f"""
SELECT min(entry_id) AS first_entry_id, {CLEANSED_SUPPLIER_COLUMNS},
       min(entered_at) AS first_seen, max(entered_at) AS last_seen
FROM {FEED} WHERE supplier_name IS NOT NULL GROUP BY ALL
"""

STREAM_SUPPLIER_TOTALS = f"""
SELECT supplier_name, date_trunc('month', ordered)::DATE AS order_month, count(*) AS order_count,
       {total("amount")} AS order_total
FROM (SELECT supplier_name, {day("order_date")} AS ordered, {amount("order_total_amount")} AS amount
      FROM {FEED}
      WHERE length(order_ref) = 5 AND {ORDER_STATUS_ID} IS NOT NULL
        AND supplier_name IS NOT NULL AND ordered IS NOT NULL AND amount IS NOT NULL
      QUALIFY 1 = row_number()
          OVER (PARTITION BY order_ref ORDER BY entered_at DESC, entry_id DESC))
GROUP BY ALL
"""

STREAM_LINE_HEADER_MATCH = f"""
SELECT l.entry_id AS line_entry_id, h.entry_id AS header_entry_id, l.order_ref AS order_line_ref,
       l.entered_at AS line_entered_at, h.entered_at AS header_entered_at
FROM {FEED} l
LEFT JOIN {FEED} h ON h.order_ref = left(l.order_ref, 5)
    AND h.entered_at BETWEEN l.entered_at - INTERVAL 168 HOUR AND l.entered_at + INTERVAL 168 HOUR
WHERE length(l.order_ref) > 5
"""

STREAM_INVOICE_ACTION = f"""
SELECT order_id, {ACTION} AS action, count(i.invoice_id) AS invoice_count,
       count(*) FILTER (WHERE i.status_id = 2) AS pending_count
FROM purchase_orders LEFT JOIN order_lines USING (order_id)
LEFT JOIN ({MERGE_INVOICE_CHANGES}) i USING (order_line_id)
GROUP BY order_id
"""
