"""DuckDB SQL equivalents of the maintenance jobs, using views named after the input tables."""

from orderloom.functions.duckdb_sql import (
    FEED,
    CLEANSED_SUPPLIER_COLUMNS,
    ORDER_STATUS_ID,
    SUPPLIER_COLUMNS,
    amount,
    day,
    total,
)
from orderloom.plans.migration.duckdb_sql import (
    APPENDED_ROWS,
    INVOICE_FAULTS,
    LINE_FAULTS,
    STAGES,
    SUPPLIER_FAULTS,
)
from orderloom.plans.reports.duckdb_sql import (
    IN_REPORTING_PERIOD,
    ORDER_SUMMARY,
    order_summary_sql,
)

PURGE_ORPHAN_INVOICES = "SELECT * FROM invoices WHERE order_line_id IS NOT NULL"

MERGE_INVOICE_CHANGES = """
SELECT *, NULL::BIGINT AS last_change_id FROM invoices ANTI JOIN invoice_changes USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, op), change_id
FROM invoice_changes
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'D'
"""


def _upsert_sql(table: str, key: str, merge_key: str, *value_columns: str) -> str:
    """Build a query for the result of upserting the `versions` relation into `table`."""
    merged_columns = ", ".join(
        f"if(v.{merge_key} IS NULL, t.{column}, v.{column}) AS {column}"
        for column in value_columns
    )
    changed_expr = " OR ".join(
        f"t.{column} IS DISTINCT FROM v.{column}" for column in value_columns
    )
    return f"""
SELECT t.{key}, t.{merge_key}, {merged_columns},
       if(v.{merge_key} IS NOT NULL AND ({changed_expr}), 'updated', 'unchanged') AS outcome
FROM {table} t LEFT JOIN versions v ON v.{merge_key} = t.{merge_key}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY entry_id),
       {merge_key}, {", ".join(value_columns)}, 'inserted'
FROM versions ANTI JOIN {table} USING ({merge_key})
"""


UPSERT_SUPPLIERS = f"""
WITH latest AS (
    SELECT * FROM (SELECT entry_id, entered_at, {CLEANSED_SUPPLIER_COLUMNS} FROM {FEED})
    WHERE {SUPPLIER_FAULTS} = []
    QUALIFY 1 = row_number()
        OVER (PARTITION BY supplier_name ORDER BY entered_at DESC, entry_id DESC)
), versions AS (
    SELECT * FROM latest v
    WHERE (SELECT count(*) FROM suppliers s WHERE s.supplier_name = v.supplier_name) < 2
      AND NOT EXISTS (SELECT 1 FROM suppliers s
                      WHERE s.supp_email = v.supp_email AND s.supplier_name <> v.supplier_name)
    QUALIFY supp_email IS NULL OR entry_id = min(entry_id) OVER (PARTITION BY supp_email)
) {_upsert_sql("suppliers", "supplier_id", *SUPPLIER_COLUMNS.split(", "))}
"""

_ORDER_VALUE_COLUMNS = (
    "order_description order_total_amount supplier_id order_date status_id".split()
)

UPSERT_ORDERS = f"""
WITH headers AS (
    SELECT entry_id, entered_at, order_ref, order_description, supplier_id,
           {amount("f.order_total_amount")} AS order_total_amount,
           {day("f.order_date")} AS order_date, {ORDER_STATUS_ID} AS status_id
    FROM {FEED} f
    JOIN (SELECT supplier_name, min(supplier_id) AS supplier_id
          FROM suppliers GROUP BY supplier_name HAVING count(*) = 1) USING (supplier_name)
    WHERE length(order_ref) = 5
), versions AS (
    SELECT * FROM headers
    WHERE order_total_amount IS NOT NULL AND order_date IS NOT NULL AND status_id IS NOT NULL
      AND coalesce(strlen(order_description), 0) <= 1000
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY entered_at DESC, entry_id DESC) = 1
) {_upsert_sql("purchase_orders", "order_id", "order_ref", *_ORDER_VALUE_COLUMNS)}
"""

REFRESH_ORDER_SUMMARY = f"""
WITH merged AS ({MERGE_INVOICE_CHANGES})
SELECT order_id,
       was.invoice_reference AS old_invoice_reference,
       now.invoice_reference AS new_invoice_reference,
       was.invoice_amount AS old_invoice_amount, now.invoice_amount AS new_invoice_amount,
       was.action AS old_action, now.action AS new_action
FROM ({ORDER_SUMMARY}) was
JOIN ({order_summary_sql("suppliers", "purchase_orders", "order_lines", "merged")}) now
    USING (order_id)
WHERE was.invoice_reference IS DISTINCT FROM now.invoice_reference
   OR was.invoice_amount IS DISTINCT FROM now.invoice_amount OR was.action <> now.action
"""

EXPORT_ORDERS_BY_MONTH = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       if({IN_REPORTING_PERIOD}, 2, 1) AS export_no, count(*) AS order_count,
       count(DISTINCT supplier_id) AS supplier_count, {total("order_total_amount")} AS order_total
FROM purchase_orders GROUP BY ALL
"""

LOAD_FEED_INTO_LEDGER = f"""
WITH upserted_suppliers AS MATERIALIZED ({UPSERT_SUPPLIERS}),
all_orders AS MATERIALIZED ({UPSERT_ORDERS.replace("FROM suppliers", "FROM upserted_suppliers")}),
all_lines AS MATERIALIZED (
    SELECT order_line_id, order_id, order_line_amount, order_line_ref FROM order_lines
    UNION ALL
    SELECT (SELECT coalesce(max(order_line_id), 0) FROM order_lines)
               + row_number() OVER (ORDER BY entry_id),
           p.id, {amount("s.order_line_amount")}, s.order_ref
    FROM {FEED} s
    JOIN (SELECT order_ref, count(*) AS n, min(order_id) AS id FROM all_orders GROUP BY ALL) p
        ON p.order_ref = left(s.order_ref, 5)
    WHERE length(s.order_ref) > 5 AND {LINE_FAULTS} = []),
all_invoices AS (
    SELECT invoice_id, order_line_id, invoice_amount FROM invoices
    UNION ALL
    SELECT (SELECT coalesce(max(invoice_id), 0) FROM invoices)
               + row_number() OVER (ORDER BY entry_id),
           p.id, {amount("s.invoice_amount")}
    FROM {FEED} s
    JOIN (SELECT order_line_ref, max(order_line_id) AS id FROM all_lines GROUP BY ALL) p
        ON p.order_line_ref = s.order_ref
    WHERE {INVOICE_FAULTS} = [])
SELECT order_id, order_ref, supplier_id, order_total_amount, outcome,
       coalesce(l.n, 0) AS line_count, coalesce(l.amount, 0) AS line_total,
       coalesce(i.n, 0) AS invoice_count, coalesce(i.amount, 0) AS invoice_total,
       l.id AS max_line_id, i.id AS max_invoice_id
FROM all_orders
LEFT JOIN (SELECT order_id, count(*) n, sum(order_line_amount) amount, max(order_line_id) id
           FROM all_lines GROUP BY ALL) l USING (order_id)
LEFT JOIN (SELECT order_id, count(*) n, sum(invoice_amount) amount, max(invoice_id) id
           FROM all_invoices JOIN all_lines USING (order_line_id) GROUP BY ALL) i USING (order_id)
"""


def _is_duplicate_sql(table: str, column: str) -> str:
    return (
        f"{column} IN (SELECT {column} FROM {table} GROUP BY ALL HAVING count(*) > 1)"
    )


_REQUIRED_COLUMNS = {
    "suppliers": "supplier_name",
    "purchase_orders": "order_ref order_total_amount supplier_id order_date status_id",
    "order_lines": "order_id order_line_amount status_id order_line_ref",
}
_MAX_LENGTHS = {
    "suppliers": dict(zip(SUPPLIER_COLUMNS.split(", "), [150, 50, 200, 15, 15, 100])),
    "purchase_orders": {"order_ref": 20, "order_description": 1000},
    "order_lines": {"order_description": 1000, "order_line_ref": 50},
    "invoices": {
        "invoice_reference": 30,
        "invoice_hold_reason": 2000,
        "invoice_description": 1000,
    },
}
_FOREIGN_KEYS = {
    "purchase_orders": {
        "supplier_id": "SELECT #1 FROM suppliers",
        "status_id": "1, 2, 3, 4",
    },
    "order_lines": {
        "order_id": "SELECT #1 FROM purchase_orders",
        "status_id": "1, 2, 3, 4",
    },
    "invoices": {"order_line_id": "SELECT #1 FROM order_lines", "status_id": "1, 2"},
}
# Each constraint is a (table, column, rule, violation predicate) tuple.
_CONSTRAINTS = [
    *((t, key, "primary_key", f"{key} IS NULL") for t, key, *_ in STAGES),
    ("suppliers", "supp_email", "unique", _is_duplicate_sql("suppliers", "supp_email")),
    *(
        (t, c, "not_null", f"{c} IS NULL")
        for t in _REQUIRED_COLUMNS
        for c in _REQUIRED_COLUMNS[t].split()
    ),
    *(
        (t, c, "length", f"strlen({c}) > {n}")
        for t in _MAX_LENGTHS
        for c, n in _MAX_LENGTHS[t].items()
    ),
    *(
        (t, c, "foreign_key", f"{c} IS NOT NULL AND {c} NOT IN ({valid_keys})")
        for t in _FOREIGN_KEYS
        for c, valid_keys in _FOREIGN_KEYS[t].items()
    ),
]


def _get_post_merge_relation(table: str) -> str:
    return "merged" if table == "invoices" else table


def _constraint_audit_sql(
    table: str, column: str, rule: str, violation_expr: str
) -> str:
    relation = _get_post_merge_relation(table)
    if rule == "primary_key":
        violation_expr += f" OR {_is_duplicate_sql(relation, column)}"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, offending_id,
       coalesce(sum(n) OVER (), 0)::BIGINT AS violation_count, filled_count, detail
FROM (SELECT count({column}) AS filled_count FROM {relation})
LEFT JOIN (SELECT #1 AS offending_id, count(*) AS n,
                  min(coalesce({column}::VARCHAR, '(missing)')) AS detail
           FROM {relation} WHERE {violation_expr} GROUP BY ALL) ON true
"""


AUDIT_STORED_LEDGER = (
    f"WITH merged AS MATERIALIZED ({MERGE_INVOICE_CHANGES})"
    + "UNION ALL".join(
        _constraint_audit_sql(*constraint) for constraint in _CONSTRAINTS
    )
)


def _key_stats_sql(table: str, key: str) -> str:
    """Build a CTE with a load's row count, the key offset of `new_<table>` and the last used key."""
    max_changed_key = (
        "(SELECT max(invoice_id) FROM invoice_changes)" if table == "invoices" else "0"
    )
    return f"""keys_{table} AS (
    SELECT (SELECT count(*) FROM new_{table}) AS added, coalesce(max({key}), 0) AS highest,
           greatest(highest, {max_changed_key}, 0) AS last_key
    FROM {table})"""


def _reload_steps_sql(
    table: str, key: str, parent_table: str, parent_key: str | None
) -> str:
    parent_key = parent_key or "NULL::BIGINT"
    return f"""
SELECT step_no, '{table}' AS table_name, stored + if(is_loaded, own.added, 0) AS row_count,
       if(is_loaded AND own.added > 0, own.last_key + loads * own.added, stored_id) AS max_id,
       own.last_key + loads * own.added AS last_key,
       greatest(stored_parent, CASE
           WHEN NOT is_loaded THEN NULL WHEN new_parent <= above.highest THEN new_parent
           ELSE new_parent - above.highest + above.last_key + (loads - 1) * above.added
       END) AS max_parent_id
FROM (VALUES (1, 0, false), (2, 1, true), (3, 1, false), (4, 2, true)) v(step_no, loads, is_loaded),
     keys_{table} own, keys_{parent_table} above,
     (SELECT max({parent_key}) AS new_parent, count(*) FROM new_{table}),
     (SELECT count(*) AS stored, coalesce(max({key}), 0) AS stored_id,
             max({parent_key}) AS stored_parent FROM {_get_post_merge_relation(table)})
"""


WITHDRAW_AND_RELOAD = (
    f"{APPENDED_ROWS}, merged AS ({MERGE_INVOICE_CHANGES}), "
    + ", ".join(_key_stats_sql(table, key) for table, key, *_ in STAGES)
    + "UNION ALL".join(
        _reload_steps_sql(table, key, STAGES[max(index - 1, 0)][0], parent_key)
        for index, (table, key, _, parent_key) in enumerate(STAGES)
    )
)
