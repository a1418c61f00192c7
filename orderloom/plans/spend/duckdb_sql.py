"""DuckDB SQL equivalents of the spend analyses, run against views named after the input tables."""

from orderloom.functions.duckdb_sql import period_text, total
from orderloom.plans.reports.duckdb_sql import IN_REPORTING_PERIOD

MONTHLY_SUPPLIER_SPEND = f"""
WITH months AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS order_month,
           count(*) AS order_count, {total("order_total_amount")} AS order_total
    FROM purchase_orders GROUP BY ALL)
SELECT m.supplier_id, m.order_month, {period_text("m.order_month")} AS order_period,
       m.order_count, m.order_total,
       sum(m.order_total) OVER (PARTITION BY m.supplier_id, year(m.order_month)
                                ORDER BY m.order_month)::DECIMAL(20,2) AS year_to_date,
       (m.order_total - coalesce(p.order_total, 0))::DECIMAL(20,2) AS change_on_month
FROM months m
LEFT JOIN months p
    ON p.supplier_id = m.supplier_id AND p.order_month + INTERVAL 1 MONTH = m.order_month
"""

SUPPLIER_SPEND_RANKING = f"""
SELECT *, rank() OVER falling AS spend_rank,
       sum(order_total) OVER falling::DECIMAL(20,2) AS cumulative_total,
       cumulative_total::DOUBLE / nullif(sum(order_total) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT supplier_id, {total("order_total_amount")} AS order_total
      FROM purchase_orders WHERE {IN_REPORTING_PERIOD} GROUP BY supplier_id)
WINDOW falling AS (ORDER BY order_total DESC)
"""

TOP_ORDERS_PER_SUPPLIER = """
SELECT order_id, supplier_id, supplier_name,
       rank() OVER (PARTITION BY supplier_id ORDER BY order_total_amount DESC)::INTEGER
           AS amount_rank,
       order_ref, order_date, order_total_amount
FROM purchase_orders LEFT JOIN suppliers USING (supplier_id)
QUALIFY amount_rank <= 2
"""

ORDER_AMOUNT_OUTLIERS = """
SELECT order_id, supplier_id, order_total_amount,
       quantile_disc(order_total_amount, 0.5) OVER peers AS median_amount,
       count(*) OVER peers AS peer_count
FROM purchase_orders WHERE order_total_amount > 0
WINDOW peers AS (PARTITION BY supplier_id)
QUALIFY peer_count >= 5 AND order_total_amount > 50 * median_amount
"""
