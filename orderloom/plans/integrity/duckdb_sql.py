"""DuckDB SQL versions of the key and constraint jobs, over views named after the input tables."""

_PRIMARY_KEYS = {
    "draft_suppliers": "supplier_id",
    "draft_orders": "order_id",
    "draft_lines": "order_line_id",
    "draft_invoices": "invoice_id",
}
_REQUIRED_COLUMNS = {
    "draft_suppliers": ["supplier_name"],
    "draft_orders": [
        "order_ref",
        "order_total_amount",
        "supplier_id",
        "order_date",
        "status_id",
    ],
    "draft_lines": ["order_id", "order_line_amount", "status_id", "order_line_ref"],
}
_MAX_LENGTHS = {
    "draft_suppliers": {
        "supplier_name": 150,
        "supp_contact_name": 50,
        "supp_address": 200,
        "supp_contact_1": 15,
        "supp_contact_2": 15,
        "supp_email": 100,
    },
    "draft_orders": {"order_ref": 20, "order_description": 1000},
    "draft_lines": {"order_description": 1000, "order_line_ref": 50},
    "draft_invoices": {
        "invoice_reference": 30,
        "invoice_hold_reason": 2000,
        "invoice_description": 1000,
    },
}
# Child table -> (parent table, amount column, maximum status code).
_CHILD_TABLES = {
    "draft_orders": ("draft_suppliers", "order_total_amount", 4),
    "draft_lines": ("draft_orders", "order_line_amount", 4),
    "draft_invoices": ("draft_lines", "invoice_amount", 2),
}
_TARGET_TABLE_NAMES = dict(
    zip(_PRIMARY_KEYS, ["suppliers", "purchase_orders", "order_lines", "invoices"])
)

_union = "\nUNION ALL\n".join

SURROGATE_KEYS = _union(f"""SELECT '{table}' AS table_name, row_id, {key} AS old_id,
               row_number() OVER (ORDER BY row_id) AS new_id
        FROM {table}""" for table, key in _PRIMARY_KEYS.items())

CHECK_PRIMARY_KEYS = _union(
    f"""SELECT '{table}' AS table_name, min(row_id) AS first_row_id, {key} AS key_value,
               CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'duplicate' END AS violation,
               count(*) AS row_count, max(row_id) AS last_row_id
        FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in _PRIMARY_KEYS.items()
)

CHECK_UNIQUE = """
SELECT supp_email, count(*) AS row_count, count(DISTINCT supplier_id) AS supplier_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM draft_suppliers WHERE supp_email <> '' GROUP BY supp_email HAVING count(*) > 1
"""

CHECK_NOT_NULL = _union(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name
        FROM {table} WHERE coalesce({column}::VARCHAR, '') = ''"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_FOREIGN_KEYS = _union(
    f"""SELECT '{table}' AS table_name, row_id, '{_PRIMARY_KEYS[parent]}' AS column_name,
               {_PRIMARY_KEYS[parent]} AS missing_value
        FROM {table} ANTI JOIN {parent} USING ({_PRIMARY_KEYS[parent]}) WHERE {_PRIMARY_KEYS[parent]} IS NOT NULL
        UNION ALL
        SELECT '{table}', row_id, 'status_id', status_id
        FROM {table} WHERE status_id NOT BETWEEN 1 AND {max_status_id}"""
    for table, (parent, _, max_status_id) in _CHILD_TABLES.items()
)

CHECK_LENGTHS = _union(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, {width} AS max_bytes,
               strlen({column})::INTEGER AS actual_bytes, length({column})::INTEGER AS actual_chars
        FROM {table} WHERE strlen({column}) > {width}"""
    for table, widths in _MAX_LENGTHS.items()
    for column, width in widths.items()
)

CHECK_AMOUNT_PRECISION = _union(
    f"""SELECT '{table}' AS table_name, row_id,
               if(abs({amount}) >= 99999999.995, 'overflow', 'rounded') AS outcome,
               {amount} AS given_amount,
               TRY_CAST(round({amount}, 2) AS DECIMAL(10,2)) AS stored_amount
        FROM {table} WHERE round({amount}, 2) <> {amount} OR abs({amount}) > 99999999.99"""
    for table, (_, amount, _) in _CHILD_TABLES.items()
)

_INVALID_KEY_ROWS = _union(
    f"""SELECT '{table}', row_id FROM {table}
        QUALIFY count({key}) OVER (PARTITION BY {key}) <> 1"""
    for table, key in _PRIMARY_KEYS.items()
)

_CHILD_OUTCOMES = ", ".join(f"""screened_{table} AS (
        SELECT '{table}' AS table_name, row_id, {_PRIMARY_KEYS[table]} AS id,
               CASE WHEN row_id IN (SELECT row_id FROM faulty WHERE faulty.table_name = '{table}')
                        THEN 'rejected'
                    WHEN {_PRIMARY_KEYS[parent]} IS NULL OR {_PRIMARY_KEYS[parent]} IN (
                        SELECT p.id FROM screened_{parent} p WHERE p.outcome = 'loaded')
                        THEN 'loaded'
                    ELSE 'parent_rejected' END AS outcome,
               TRY_CAST(round({amount}, 2) AS DECIMAL(10,2)) AS amount
        FROM {table})""" for table, (parent, amount, _) in _CHILD_TABLES.items())

TYPED_TABLE_LOAD = f"""
WITH faulty AS MATERIALIZED (
    SELECT table_name, row_id FROM ({CHECK_NOT_NULL})
    UNION ALL SELECT table_name, row_id FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL SELECT table_name, row_id FROM ({CHECK_LENGTHS})
    UNION ALL SELECT table_name, row_id FROM ({CHECK_AMOUNT_PRECISION}) WHERE outcome = 'overflow'
    UNION ALL SELECT 'draft_suppliers', row_id
              FROM draft_suppliers SEMI JOIN ({CHECK_UNIQUE}) USING (supp_email)
    UNION ALL {_INVALID_KEY_ROWS}
), screened_draft_suppliers AS (
    SELECT 'draft_suppliers' AS table_name, row_id, supplier_id AS id,
           CASE WHEN row_id IN (
               SELECT row_id FROM faulty WHERE faulty.table_name = 'draft_suppliers')
           THEN 'rejected' ELSE 'loaded' END AS outcome,
           NULL::DECIMAL(10,2) AS amount
    FROM draft_suppliers
), {_CHILD_OUTCOMES}
SELECT table_name, row_id, outcome, CASE WHEN outcome = 'loaded' THEN amount END AS stored_amount
FROM ({_union(f"SELECT * FROM screened_{table}" for table in _PRIMARY_KEYS)})
"""

_ROW_COUNTS = _union(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS stored,
               count(*) AS drafted, count(*) FILTER (WHERE outcome = 'loaded') AS loaded
        FROM outcomes o WHERE o.table_name = '{draft}'"""
    for draft, name in _TARGET_TABLE_NAMES.items()
)

PUBLISH_LEDGER = f"""
WITH outcomes AS MATERIALIZED ({TYPED_TABLE_LOAD}),
sizes AS (SELECT *, bool_and(drafted = loaded) OVER () AS flawless FROM ({_ROW_COUNTS}))
SELECT 1 AS attempt, table_name, drafted AS offered_rows, flawless AS published,
       if(flawless, drafted, stored) AS visible_rows
FROM sizes
UNION ALL SELECT 2, table_name, loaded, false, if(flawless, drafted, stored) FROM sizes
UNION ALL SELECT 3, table_name, loaded, true, loaded FROM sizes
"""

STATUS_LOOKUPS_SEED = """
SELECT 'order_status' AS lookup_name, code::BIGINT AS status_id, status_name,
       (SELECT count(*) FROM purchase_orders o WHERE o.status_id = code)
       + (SELECT count(*) FROM order_lines l WHERE l.status_id = code) AS used_by
FROM (VALUES (1, 'Open'), (2, 'Closed'), (3, 'Cancelled'), (4, 'Received')) t(code, status_name)
UNION ALL
SELECT 'invoice_status', code, status_name,
       (SELECT count(*) FROM invoices i WHERE i.status_id = code)
FROM (VALUES (1, 'Paid'), (2, 'Pending')) t(code, status_name)
"""

ORDER_STATUS_SEED = (
    f"SELECT * FROM ({STATUS_LOOKUPS_SEED}) WHERE lookup_name = 'order_status'"
)
INVOICE_STATUS_SEED = (
    f"SELECT * FROM ({STATUS_LOOKUPS_SEED}) WHERE lookup_name = 'invoice_status'"
)
