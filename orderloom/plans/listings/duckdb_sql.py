"""DuckDB SQL versions of the listing queries, over views named after the input tables."""

from orderloom.functions.duckdb_sql import (
    CLEANSED_SUPPLIER_COLUMNS,
    STAGING,
    amount,
    day,
    is_email,
    money_text,
    order_number,
    order_status,
    period_text,
    phone,
    repaired_contact,
    title_case,
    total,
)
from orderloom.plans.reports.duckdb_sql import IN_REPORTING_PERIOD, INVOICES_WITH_ORDERS

STAGED_ROWS = f"SELECT * FROM {STAGING}"

REFERENCE_LENGTHS = f"""
SELECT length(order_ref)::INTEGER AS characters, count(*) AS row_count FROM {STAGING} GROUP BY ALL
"""

REPAIRED_PHONE_FIELDS = f"""
SELECT src_seq, supp_contact_number, {repaired_contact("supp_contact_number")} AS repaired
FROM {STAGING} WHERE repaired <> supp_contact_number
"""

DROPPED_THIRD_PHONES = f"""
SELECT src_seq, supplier_name, {phone(3)} AS third_phone
FROM {STAGING} WHERE third_phone IS NOT NULL
"""

PADDED_SUPPLIER_NAMES = """
SELECT src_seq, supplier_name, trim(supplier_name, ' ') AS trimmed
FROM order_staging WHERE supplier_name LIKE ' %' OR supplier_name LIKE '% '
"""

SUPPLIER_VARIANTS = f"SELECT DISTINCT {CLEANSED_SUPPLIER_COLUMNS} FROM {STAGING}"

TYPED_ORDER_TOTALS = f"""
SELECT src_seq, order_total_amount, {amount("order_total_amount")} AS amount
FROM {STAGING} WHERE length(order_ref) = 5
"""

DECIMAL_COMMA_AMOUNTS = rf"""
SELECT src_seq, column_name, typed, TRY_CAST(replace(typed, ',', '') AS DECIMAL(10,2)) AS loads_as,
       TRY_CAST(replace(typed, ',', '.') AS DECIMAL(10,2)) AS probably
FROM order_staging
UNPIVOT (typed FOR column_name IN (order_total_amount, order_line_amount, invoice_amount))
WHERE regexp_full_match(typed, '\d+,\d\d?')
"""

DATE_SPELLINGS = f"""
SELECT typed, {day("typed")} AS parsed_date, count(*) AS row_count
FROM (SELECT unnest([order_date, invoice_date]) AS typed FROM order_staging)
WHERE typed <> '' GROUP BY typed
"""

KNOWN_HEADER_SUPPLIERS = f"""
SELECT src_seq, supplier_name,
       if(count(s.supplier_id) = 1, min(s.supplier_id), NULL) AS supplier_id,
       count(s.supplier_id) AS matches
FROM {STAGING} LEFT JOIN suppliers s USING (supplier_name)
WHERE length(order_ref) = 5 GROUP BY src_seq, supplier_name
"""

LINE_HEADERS = """
SELECT l.src_seq, l.order_ref, if(count(h.src_seq) = 1, min(h.src_seq), NULL) AS header_seq,
       count(h.src_seq) AS matches
FROM order_staging l LEFT JOIN order_staging h ON h.order_ref = left(l.order_ref, 5)
WHERE length(l.order_ref) > 5 GROUP BY l.src_seq, l.order_ref
"""

HIGHEST_KEYS = """
SELECT 'suppliers' AS table_name, max(supplier_id) AS max_id FROM suppliers
UNION ALL SELECT 'purchase_orders', max(order_id) FROM purchase_orders
UNION ALL SELECT 'order_lines', max(order_line_id) FROM order_lines
UNION ALL SELECT 'invoices', max(invoice_id) FROM invoices
"""

SUPPLIER_DISPLAY_NAMES = f"""
SELECT supplier_id, {title_case("supplier_name")} AS display_name FROM suppliers
"""

MAILING_LABELS = """
SELECT supplier_id, concat_ws(', ', supplier_name, supp_contact_name, supp_address) AS label
FROM suppliers
"""

UNREACHABLE_BY_EMAIL = f"""
SELECT supplier_id, supp_email FROM suppliers
WHERE supp_email <> '' AND NOT {is_email("supp_email")}
"""

SUPPLIER_TOTALS = f"""
SELECT supplier_id, {total("order_total_amount")} AS order_total FROM purchase_orders GROUP BY ALL
"""

SUPPLIERS_BY_ORDER_COUNT = """
SELECT order_count, count(*) AS supplier_count
FROM (SELECT count(*) AS order_count FROM purchase_orders GROUP BY supplier_id) GROUP BY ALL
"""

ORDER_REGISTER = f"""
SELECT *, {period_text("order_date")} AS order_period, {order_status("status_id")} AS order_status
FROM purchase_orders
"""

ORDER_NUMBERS = f"""
SELECT order_id, order_ref, {order_number("order_ref")} AS order_number FROM purchase_orders
"""

PERIOD_ORDERS = f"SELECT * FROM purchase_orders WHERE {IN_REPORTING_PERIOD}"

ORDERS_NEWEST_FIRST = "SELECT * FROM purchase_orders ORDER BY order_date DESC, order_id"

RANKED_ORDERS = """
SELECT order_id, order_total_amount, rank() OVER (ORDER BY order_total_amount DESC) AS amount_rank
FROM purchase_orders
"""

ORDER_CONTACTS = """
SELECT order_id, order_ref, supplier_name, supp_contact_name, supp_email
FROM purchase_orders JOIN suppliers USING (supplier_id)
"""

ORDERS_WITH_LINE_TOTALS = f"""
SELECT order_id, order_total_amount, {total("order_line_amount")} AS line_total
FROM purchase_orders JOIN order_lines USING (order_id) GROUP BY ALL
"""

LINE_PREFIXES = """
SELECT order_id, if(length(order_line_ref) < 5, NULL, left(order_line_ref, 5)) AS header_ref,
       count(*) AS line_count
FROM order_lines GROUP BY ALL
"""

NEWEST_INSTALMENTS = """
SELECT order_line_ref, order_line_id,
       max(order_line_id) OVER (PARTITION BY order_line_ref) AS newest_line_id
FROM order_lines
"""

INVOICES_OF_STATUS = "SELECT * FROM invoices WHERE status_id = 1"

INVOICES_TO_SETTLE = (
    "SELECT * FROM invoices WHERE status_id = 2 AND invoice_amount <> 0"
)

INCOMPLETE_INVOICES = """
SELECT * FROM invoices
WHERE order_line_id IS NULL
   OR (invoice_reference IS NOT NULL AND (status_id IS NULL OR invoice_amount IS NULL))
"""

INVOICE_KINDS = """
SELECT invoice_id,
       CASE WHEN invoice_amount < 0 THEN 'credit note' WHEN invoice_amount < 99999999.99 THEN 'bill'
            WHEN invoice_amount IS NOT NULL THEN 'placeholder' END AS kind
FROM invoices
"""

BOOKED_AMOUNTS = """
SELECT invoice_id, coalesce(invoice_amount, 0)::DECIMAL(20,2) AS booked_amount FROM invoices
"""

PRINTED_AMOUNTS = f"""
SELECT invoice_id, {money_text("invoice_amount")} AS printed_amount FROM invoices
"""

INVOICE_MATCH_KEYS = """
SELECT invoice_id,
       nullif(upper(regexp_replace(invoice_reference, '[^A-Za-z0-9]', '', 'g')), '') AS match_key
FROM invoices
"""

INVOICE_PAYEES = f"""
SELECT invoice_id, order_line_ref, order_ref, supplier_name
FROM {INVOICES_WITH_ORDERS} LEFT JOIN suppliers USING (supplier_id)
"""

INVOICES_ON_CANCELLED_LINES = """
SELECT * FROM invoices
WHERE order_line_id IN (SELECT l.order_line_id FROM order_lines l WHERE l.status_id = 3)
"""

LINES_WITH_INVOICES = """
SELECT order_line_id, order_line_amount, invoice_id, invoice_amount
FROM order_lines LEFT JOIN invoices USING (order_line_id)
"""

BILLED_PER_LINE = f"""
SELECT order_line_id, {total("invoice_amount")} AS billed_amount
FROM invoices SEMI JOIN order_lines USING (order_line_id) GROUP BY ALL
"""

REFERENCES_PER_LINE = """
SELECT order_line_id,
       string_agg(invoice_reference, '|' ORDER BY invoice_date NULLS LAST, invoice_reference)
           AS invoice_references_concat
FROM invoices SEMI JOIN order_lines USING (order_line_id) GROUP BY ALL
"""

FIRST_INVOICE_REFERENCES = """
SELECT order_id, min(invoice_reference) AS first_reference
FROM invoices JOIN order_lines USING (order_line_id) GROUP BY ALL
"""

INVOICE_STATUSES_PER_ORDER = """
SELECT order_id, count(*) FILTER (WHERE i.status_id = 1) AS paid_count,
       count(*) FILTER (WHERE i.status_id NOT IN (1, 2)) AS other_count,
       count(*) FILTER (WHERE i.status_id IS NULL) AS blank_count,
       count(*) FILTER (WHERE i.status_id = 2) AS pending_count
FROM invoices i JOIN order_lines USING (order_line_id) GROUP BY ALL
"""

BILLED_PER_PERIOD = f"""
SELECT {period_text("invoice_date")} AS invoice_period, {total("invoice_amount")} AS billed_amount
FROM invoices GROUP BY ALL
"""

INVOICE_COMPLETENESS = """
SELECT status_id, count(*) AS invoice_count, count(invoice_date) AS with_date,
       count(invoice_amount) AS with_amount
FROM invoices GROUP BY ALL
"""
