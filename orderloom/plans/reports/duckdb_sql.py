"""DuckDB SQL equivalents of the reports, run against views named after the input tables."""

from orderloom.functions.duckdb_sql import (
    display_phone,
    money_text,
    order_number,
    order_status,
    period_text,
    title_case,
    total,
)

IN_REPORTING_PERIOD = "order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'"

# Aggregates an order's invoices (alias `i`), whose columns may all be null after an outer join.
ACTION = """CASE
    WHEN count(*) FILTER (WHERE i.status_id = 2) > 0 THEN 'To follow up'
    WHEN count(i.invoice_id) > count(i.status_id) THEN 'To verify'
    WHEN bool_and(i.status_id = 1) THEN 'OK'
    ELSE 'Unknown Status' END"""

INVOICES_WITH_ORDERS = """(
    SELECT i.*, l.order_line_ref, o.order_id, o.order_ref, o.supplier_id
    FROM invoices i
    LEFT JOIN order_lines l ON l.order_line_id = i.order_line_id
    LEFT JOIN purchase_orders o ON o.order_id = l.order_id)"""


def order_summary_sql(suppliers: str, orders: str, lines: str, invoices: str) -> str:
    """Build the order summary query from the given table or view names."""
    return f"""
SELECT o.order_id, {order_number("o.order_ref")} AS order_reference,
       {period_text("o.order_date")} AS order_period, s.supplier_name,
       {money_text("o.order_total_amount")} AS order_total_amount,
       o.order_total_amount AS order_total_amount_nbr,
       {order_status("o.status_id")} AS order_status, b.smallest AS invoice_reference,
       {money_text("b.amount")} AS invoice_amount, a.action
FROM {orders} o
LEFT JOIN {suppliers} s ON s.supplier_id = o.supplier_id
LEFT JOIN (
    SELECT order_ref, min(invoice_reference) AS smallest, {total("invoice_amount")} AS amount
    FROM {invoices} JOIN {lines} USING (order_line_id) JOIN {orders} USING (order_id)
    GROUP BY order_ref) b ON b.order_ref = o.order_ref
JOIN (
    SELECT order_id, {ACTION} AS action
    FROM {orders} LEFT JOIN {lines} USING (order_id) LEFT JOIN {invoices} i USING (order_line_id)
    GROUP BY order_id) a ON a.order_id = o.order_id
"""


ORDER_SUMMARY = order_summary_sql(
    "suppliers", "purchase_orders", "order_lines", "invoices"
)

INVOICE_DETAILS = f"""
SELECT invoice_id, invoice_reference, invoice_date,
       CASE status_id WHEN 1 THEN 'Paid' WHEN 2 THEN 'Pending' END AS invoice_status,
       invoice_hold_reason, invoice_amount, invoice_description, order_line_id, order_line_ref,
       order_ref, order_id
FROM {INVOICES_WITH_ORDERS}
"""

ORDER_INVOICE_ROLLUP = f"""
SELECT order_ref, {total("i.invoice_amount")} AS invoice_amount,
       left(min(i.invoice_reference), 9) AS invoice_reference,
       string_agg(i.invoice_reference, '|' ORDER BY invoice_date NULLS LAST, i.invoice_reference)
           AS invoice_references_concat
FROM {INVOICES_WITH_ORDERS} i
GROUP BY order_ref
"""

INVOICE_ACTION = f"""
SELECT order_id, {ACTION} AS action
FROM purchase_orders LEFT JOIN order_lines USING (order_id)
LEFT JOIN invoices i USING (order_line_id)
GROUP BY order_id
"""

ORDER_FULL_DETAILS = f"""
SELECT o.order_id, m.order_reference, m.order_period AS order_date,
       o.order_date AS order_date_date, o.order_description, m.order_total_amount,
       m.order_total_amount_nbr, m.order_status, {title_case("s.supplier_name")} AS supplier_name,
       r.invoice_reference, m.invoice_amount, m.action, s.supplier_id, r.invoice_references_concat
FROM purchase_orders o
JOIN ({ORDER_SUMMARY}) m ON m.order_id = o.order_id
LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id
LEFT JOIN ({ORDER_INVOICE_ROLLUP}) r ON r.order_ref = o.order_ref
"""


def _second_highest_order_sql(column: str) -> str:
    return f"""
SELECT order_id, order_reference, order_date, supplier_name, order_total_amount, order_status,
       invoice_references_concat AS invoice_references
FROM ({ORDER_FULL_DETAILS})
QUALIFY rank() OVER (ORDER BY {column} DESC) = 2
"""


SECOND_HIGHEST_ORDER = _second_highest_order_sql("order_total_amount")
NTH_HIGHEST_BY_AMOUNT = _second_highest_order_sql("order_total_amount_nbr")

SUPPLIER_ORDER_SUMMARY = rf"""
SELECT supplier_id, supplier_name, supp_contact_name,
       {display_phone("s.supp_contact_1")} AS supp_contact_1,
       {display_phone("s.supp_contact_2")} AS supp_contact_2,
       count(*) FILTER (WHERE regexp_matches(order_ref, '\d')) AS total_orders,
       {total("o.order_total_amount")} AS order_total_amount
FROM suppliers s JOIN purchase_orders o USING (supplier_id)
WHERE {IN_REPORTING_PERIOD}
GROUP BY ALL
"""

FORMAT_CONTACT_NUMBERS = f"""
SELECT supplier_id, contact_no, {display_phone("phone")} AS formatted,
       CASE WHEN coalesce(phone, '') = '' THEN 'missing'
            WHEN length(phone) IN (7, 8) THEN 'ok' ELSE 'bad_length' END AS outcome
FROM (SELECT supplier_id, 1 AS contact_no, supp_contact_1 AS phone FROM suppliers
      UNION ALL SELECT supplier_id, 2, supp_contact_2 FROM suppliers)
"""

NAMED_VIEWS = f"""
SELECT 'invoice_details' AS view_name, count(*) AS row_count,
       {total("invoice_amount")} AS amount_total
FROM ({INVOICE_DETAILS})
UNION ALL SELECT 'order_invoice_rollup', count(*), {total("invoice_amount")}
FROM ({ORDER_INVOICE_ROLLUP})
UNION ALL SELECT 'order_full_details', count(*), {total("order_total_amount_nbr")}
FROM ({ORDER_FULL_DETAILS})
UNION ALL SELECT 'order_summary', count(*), {total("order_total_amount_nbr")}
FROM ({ORDER_SUMMARY})
UNION ALL SELECT 'second_highest_order', count(*), NULL FROM ({SECOND_HIGHEST_ORDER})
UNION ALL SELECT 'supplier_order_summary', count(*), {total("order_total_amount")}
FROM ({SUPPLIER_ORDER_SUMMARY})
"""

SQL_LOOKUP_FUNCTION = f"""
SELECT status_id, action, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       {total("order_line_amount")} AS line_amount
FROM order_lines
JOIN (SELECT order_id, {ACTION} AS action
      FROM order_lines LEFT JOIN invoices i USING (order_line_id)
      GROUP BY order_id) USING (order_id)
GROUP BY status_id, action
"""

SUPPLIER_PHONE_FAULTS = f"""
SELECT supplier_id, contact_no, phone, -20003 AS error_code
FROM suppliers, LATERAL (VALUES (1, supp_contact_1), (2, supp_contact_2)) p(contact_no, phone)
WHERE length(phone) NOT IN (0, 7, 8)
  AND supplier_id IN (SELECT supplier_id FROM purchase_orders WHERE {IN_REPORTING_PERIOD})
"""
