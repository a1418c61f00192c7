"""DuckDB SQL equivalents of the exact accounts-payable jobs, over views named after the inputs."""

from orderloom.functions.duckdb_sql import total
from orderloom.plans.reports.duckdb_sql import INVOICE_ACTION, INVOICES_WITH_ORDERS

ORDER_RECONCILIATION = f"""
SELECT *, (order_total - line_total)::DECIMAL(20,2) AS header_gap,
       (line_total - invoice_total)::DECIMAL(20,2) AS unbilled
FROM (SELECT order_id, order_total_amount AS order_total, count(order_line_id) AS line_count,
             {total("order_line_amount")} AS line_total
      FROM purchase_orders LEFT JOIN order_lines USING (order_id) GROUP BY ALL)
JOIN (SELECT order_id, count(invoice_id) AS invoice_count,
             {total("invoice_amount")} AS invoice_total,
             {total("invoice_amount", "i.status_id = 1")} AS paid_total
      FROM purchase_orders LEFT JOIN {INVOICES_WITH_ORDERS} i USING (order_id) GROUP BY ALL)
USING (order_id)
"""

LINE_BILLING_MATCH = f"""
SELECT *, CASE WHEN billed_amount IS NULL THEN 'unbilled'
               WHEN billed_amount < ordered_amount THEN 'under' ELSE 'over' END AS verdict
FROM (SELECT order_id, order_line_ref, count(*) AS line_count,
             {total("order_line_amount")} AS ordered_amount
      FROM order_lines GROUP BY ALL)
LEFT JOIN (SELECT order_id, order_line_ref, sum(invoice_amount)::DECIMAL(20,2) AS billed_amount
           FROM order_lines JOIN invoices USING (order_line_id) GROUP BY ALL)
USING (order_id, order_line_ref)
WHERE billed_amount IS NULL OR billed_amount <> ordered_amount
"""

DUPLICATE_INVOICES = f"""
SELECT invoice_id, min(invoice_id) OVER same AS first_invoice_id, supplier_id, match_key,
       invoice_amount, count(*) OVER same AS group_size
FROM (SELECT *, upper(regexp_replace(invoice_reference, '[^A-Za-z0-9]', '', 'g')) AS match_key
      FROM {INVOICES_WITH_ORDERS})
WHERE order_id IS NOT NULL AND match_key <> '' AND invoice_amount IS NOT NULL
WINDOW same AS (PARTITION BY supplier_id, match_key, invoice_amount)
QUALIFY invoice_id <> first_invoice_id
"""

AMBIGUOUS_LOOKUP_KEYS = """
SELECT key_name, key_value, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (SELECT 'supplier_name', supplier_name, supplier_id FROM suppliers
      UNION ALL SELECT 'order_ref', order_ref, order_id FROM purchase_orders
      UNION ALL SELECT 'order_line_ref', order_line_ref, order_line_id FROM order_lines
     ) t(key_name, key_value, id)
GROUP BY key_name, key_value HAVING count(*) > 1
"""

PENDING_INVOICE_AGING = f"""
SELECT supplier_id,
       CASE WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'undated' END AS age_band,
       count(*) AS invoice_count, {total("invoice_amount")} AS pending_amount,
       min(invoice_date) AS oldest_date
FROM (SELECT *, DATE '2023-03-31' - invoice_date AS age FROM {INVOICES_WITH_ORDERS})
WHERE status_id = 2 GROUP BY ALL
"""

HOLD_REASON_SUMMARY = f"""
SELECT nullif(lower(trim(invoice_hold_reason, ' ')), '') AS hold_reason,
       count(*) AS invoice_count, {total("invoice_amount")} AS pending_amount,
       count(DISTINCT order_id) AS order_count, count(DISTINCT supplier_id) AS supplier_count
FROM {INVOICES_WITH_ORDERS} WHERE status_id = 2 GROUP BY ALL
"""

SUPPLIER_ACTION_SUMMARY = f"""
SELECT supplier_id, supplier_name,
       count(*) FILTER (WHERE action = 'To follow up') AS follow_up_orders,
       count(*) FILTER (WHERE action = 'To verify') AS verify_orders,
       count(*) FILTER (WHERE action = 'OK') AS ok_orders,
       count(*) FILTER (WHERE action = 'Unknown Status') AS unknown_orders,
       {total("order_total_amount", "action = 'To follow up'")} AS follow_up_total,
       first(order_id ORDER BY order_date, order_id) FILTER (WHERE action = 'To follow up')
           AS oldest_follow_up_id
FROM suppliers LEFT JOIN purchase_orders USING (supplier_id)
LEFT JOIN ({INVOICE_ACTION}) USING (order_id)
GROUP BY supplier_id, supplier_name
"""

PENDING_BALANCE_BY_DAY = f"""
WITH days AS (
    SELECT changed_at::DATE AS balance_day, count(DISTINCT change_id) AS change_count
    FROM invoice_changes GROUP BY ALL
), versions AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY invoice_id ORDER BY changed_at, change_id) AS replaced_at
    FROM (SELECT invoice_id, changed_at, change_id, op, status_id, invoice_amount
          FROM invoice_changes
          UNION SELECT invoice_id, TIMESTAMP '-infinity', 0, 'I', status_id, invoice_amount
          FROM invoices)
)
SELECT balance_day, count(invoice_id) AS pending_count,
       {total("invoice_amount")} AS pending_amount, change_count
FROM days LEFT JOIN (SELECT * FROM versions WHERE status_id = 2 AND op <> 'D')
    ON changed_at::DATE <= balance_day AND balance_day < replaced_at::DATE
GROUP BY balance_day, change_count
"""
