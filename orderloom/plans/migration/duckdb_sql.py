"""DuckDB SQL implementation of the migration, over views named after the input tables."""

from orderloom.functions.duckdb_sql import (
    INVOICE_STATUS_ID,
    CLEANSED_SUPPLIER_COLUMNS,
    ORDER_STATUS_ID,
    STAGING,
    SUPPLIER_COLUMNS,
    amount,
    day,
    is_invalid_date,
    is_overflow,
    total,
)
from orderloom.plans.reports.duckdb_sql import order_summary_sql

# One (table, primary key, amount column, foreign key to parent) tuple per stage.
STAGES = [
    ("suppliers", "supplier_id", None, None),
    ("purchase_orders", "order_id", "order_total_amount", "supplier_id"),
    ("order_lines", "order_line_id", "order_line_amount", "order_id"),
    ("invoices", "invoice_id", "invoice_amount", "order_line_id"),
]
_union = "\nUNION ALL\n".join


def _faults_sql(**rules: str) -> str:
    """Build a SQL list of the (column, rule) pairs whose rule expression is not null."""
    entries = ", ".join(
        f"{{'column_name': '{name}', 'rule': {r}}}" for name, r in rules.items()
    )
    return f"list_filter([{entries}], lambda fault: fault.rule IS NOT NULL)"


def _length_check_sql(column: str, max_bytes: int) -> str:
    return f"CASE WHEN strlen({column}) > {max_bytes} THEN 'length' END"


def _required_amount_check_sql(column: str) -> str:
    return f"""CASE WHEN {is_overflow(column)} THEN 'precision'
        WHEN {amount(column)} IS NULL THEN 'not_null' END"""


def _sum_amount_sql(column: str | None) -> str:
    return total(column) if column else "NULL::DECIMAL(20,2)"


SUPPLIER_FAULTS = _faults_sql(
    supplier_name=f"if(supplier_name IS NULL, 'not_null', {_length_check_sql('supplier_name', 150)})",
    supp_contact_name=_length_check_sql("supp_contact_name", 50),
    supp_address=_length_check_sql("supp_address", 200),
    supp_contact_1=_length_check_sql("supp_contact_1", 15),
    supp_contact_2=_length_check_sql("supp_contact_2", 15),
    supp_email=_length_check_sql("supp_email", 100),
)
_LOOKUP_FAULT = (
    "CASE WHEN p.n IS NULL THEN 'not_null' WHEN p.n > 1 THEN 'ambiguous_lookup' END"
)
_ORDER_FAULTS = _faults_sql(
    order_date=f"""CASE WHEN {is_invalid_date("s.order_date")} THEN 'invalid_date'
        WHEN {day("s.order_date")} IS NULL THEN 'not_null' END""",
    order_total_amount=_required_amount_check_sql("s.order_total_amount"),
    order_description=_length_check_sql("order_description", 1000),
    supplier_id=_LOOKUP_FAULT,
)
LINE_FAULTS = _faults_sql(
    order_id=_LOOKUP_FAULT,
    order_line_amount=_required_amount_check_sql("s.order_line_amount"),
    order_description=_length_check_sql("order_description", 1000),
    order_line_ref=_length_check_sql("s.order_ref", 50),
    status_id=f"CASE WHEN {ORDER_STATUS_ID} IS NULL THEN 'not_null' END",
)
INVOICE_FAULTS = _faults_sql(
    invoice_date=f"CASE WHEN {is_invalid_date('s.invoice_date')} THEN 'invalid_date' END",
    invoice_amount=f"CASE WHEN {is_overflow('s.invoice_amount')} THEN 'precision' END",
    invoice_reference=_length_check_sql("invoice_reference", 30),
    invoice_hold_reason=_length_check_sql("invoice_hold_reason", 2000),
    invoice_description=_length_check_sql("invoice_description", 1000),
)


def _build_migration_ctes(batch: str = "0", onto_ledger: bool = False) -> str:
    """Build the `screened_<table>` and `new_<table>` CTEs, migrating each `batch` independently."""

    def union_existing_sql(table: str, columns: str) -> str:
        return f"UNION ALL SELECT 0, {columns} FROM {table}" if onto_ledger else ""

    def assign_keys_sql(table: str, key: str) -> str:
        max_key = (
            f"(SELECT coalesce(max({key}), 0) FROM {table})" if onto_ledger else "0"
        )
        return f"""new_{table} AS MATERIALIZED (
            SELECT *, {max_key} + row_number() OVER (ORDER BY src_seq) AS {key}
            FROM screened_{table} WHERE faults = [] AND NOT dropped)"""

    join_condition = " AND ".join(
        f"c.{c} IS NOT DISTINCT FROM k.{c}" for c in SUPPLIER_COLUMNS.split(", ")
    )
    anti_join = f"ANTI JOIN suppliers k ON {join_condition}" if onto_ledger else ""
    email_exists = (
        "supp_email IN (SELECT supp_email FROM suppliers)" if onto_ledger else "false"
    )
    return f"""
WITH staged AS MATERIALIZED (SELECT {batch} AS batch, * FROM {STAGING}),
candidates AS (
    SELECT *, {SUPPLIER_FAULTS} AS own_faults
    FROM (SELECT batch, {CLEANSED_SUPPLIER_COLUMNS}, min(src_seq) AS src_seq FROM staged GROUP BY ALL) c
    {anti_join}),
screened_suppliers AS MATERIALIZED (
    SELECT batch, src_seq, {SUPPLIER_COLUMNS}, false AS dropped,
           CASE WHEN own_faults = [] AND supp_email IS NOT NULL AND ({email_exists} OR 1 < row_number()
                    OVER (PARTITION BY batch, supp_email, own_faults = [] ORDER BY src_seq))
                THEN {_faults_sql(supp_email="'unique'")} ELSE own_faults END AS faults
    FROM candidates),
{assign_keys_sql("suppliers", "supplier_id")},
screened_purchase_orders AS MATERIALIZED (
    SELECT batch, src_seq, order_ref, order_description,
           {amount("s.order_total_amount")} AS order_total_amount, p.id AS supplier_id,
           {day("s.order_date")} AS order_date, {ORDER_STATUS_ID} AS status_id,
           status_id IS NULL AS dropped, if(dropped, [], {_ORDER_FAULTS}) AS faults
    FROM staged s
    LEFT JOIN (SELECT batch, supplier_name, count(*) AS n, min(supplier_id) AS id
               FROM (SELECT batch, supplier_name, supplier_id FROM new_suppliers
                     {union_existing_sql("suppliers", "supplier_name, supplier_id")})
               GROUP BY ALL) p USING (batch, supplier_name)
    WHERE length(order_ref) = 5),
{assign_keys_sql("purchase_orders", "order_id")},
screened_order_lines AS MATERIALIZED (
    SELECT s.batch, src_seq, p.id AS order_id, order_description,
           {amount("s.order_line_amount")} AS order_line_amount, {ORDER_STATUS_ID} AS status_id,
           s.order_ref AS order_line_ref, false AS dropped, {LINE_FAULTS} AS faults
    FROM staged s
    LEFT JOIN (SELECT batch, order_ref, count(*) AS n, min(order_id) AS id
               FROM (SELECT batch, order_ref, order_id FROM new_purchase_orders
                     {union_existing_sql("purchase_orders", "order_ref, order_id")})
               GROUP BY ALL) p ON p.batch = s.batch AND p.order_ref = left(s.order_ref, 5)
    WHERE length(s.order_ref) > 5),
{assign_keys_sql("order_lines", "order_line_id")},
screened_invoices AS MATERIALIZED (
    SELECT s.batch, src_seq, invoice_reference, {day("s.invoice_date")} AS invoice_date,
           {INVOICE_STATUS_ID} AS status_id, invoice_hold_reason,
           {amount("s.invoice_amount")} AS invoice_amount, invoice_description,
           p.id AS order_line_id, {INVOICE_FAULTS} AS faults,
           faults = [] AND p.id IS NULL AS dropped
    FROM staged s
    LEFT JOIN (SELECT batch, order_line_ref, max(order_line_id) AS id
               FROM (SELECT batch, order_line_ref, order_line_id FROM new_order_lines
                     {union_existing_sql("order_lines", "order_line_ref, order_line_id")})
               GROUP BY ALL) p ON p.batch = s.batch AND p.order_line_ref = s.order_ref),
{assign_keys_sql("invoices", "invoice_id")}
"""


MIGRATE_SUPPLIERS = f"""{_build_migration_ctes()}
SELECT supplier_id, src_seq AS first_src_seq, {SUPPLIER_COLUMNS} FROM new_suppliers
"""

MIGRATE_ORDERS = f"""{_build_migration_ctes()}
SELECT src_seq, order_id, order_ref, order_description, order_total_amount, supplier_id,
       order_date, status_id
FROM new_purchase_orders
"""

MIGRATE_ORDER_LINES = f"""{_build_migration_ctes()}
SELECT src_seq, order_line_id, order_id, order_description, order_line_amount, status_id,
       order_line_ref
FROM new_order_lines
"""

MIGRATE_INVOICES = f"""{_build_migration_ctes()}
SELECT src_seq, invoice_id, invoice_reference, invoice_date, status_id, invoice_hold_reason,
       invoice_amount, invoice_description, order_line_id
FROM new_invoices
"""

# Omits `detail`, which is a human-readable message.
MIGRATION_FAULTS = _build_migration_ctes() + _union(
    f"""SELECT '{table}' AS stage, src_seq, fault.column_name, {-20000 - stage_no} AS error_code,
               fault.rule
        FROM (SELECT src_seq, unnest(faults) AS fault FROM screened_{table})"""
    for stage_no, (table, *_) in enumerate(STAGES, start=1)
)

MIGRATE_ALL = _build_migration_ctes() + _union(
    [
        *(f"""SELECT '{table}' AS table_name, count(*) AS loaded_rows,
                       (SELECT count(*) FROM screened_{table} WHERE faults <> []) AS rejected_rows,
                       (SELECT count(*) FROM screened_{table} WHERE dropped) AS dropped_rows,
                       {_sum_amount_sql(amount_column)} AS amount_total
                FROM new_{table}""" for table, _, amount_column, _ in STAGES),
        "SELECT 'order_status', 4, 0, 0, NULL",
        "SELECT 'invoice_status', 2, 0, 0, NULL",
    ]
)

MIGRATE_AND_REPORT = _build_migration_ctes() + order_summary_sql(
    *(f"new_{table}" for table, *_ in STAGES)
)

MIGRATE_RESTART = _build_migration_ctes() + _union(
    f"""SELECT '{table}' AS table_name, {attempt} AS attempt, count(*) AS row_count,
               coalesce(max({key}), 0) AS max_id, {_sum_amount_sql(amount_column)} AS amount_total,
               {f"count(DISTINCT {parent_key})" if parent_key else "NULL::BIGINT"} AS parents_used
        FROM new_{table}"""
    for attempt, (table, key, amount_column, parent_key) in zip([1, 1, 2, 2], STAGES)
)

APPENDED_ROWS = _build_migration_ctes(onto_ledger=True)

MIGRATE_APPEND = APPENDED_ROWS + _union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
               count(*) AS rows_added,
               (SELECT count(*) FROM screened_{table} WHERE faults <> []) AS rejected_rows,
               coalesce(max({key}), (SELECT max({key}) FROM {table}), 0) AS max_id,
               {_sum_amount_sql(amount_column)} AS added_amount
        FROM new_{table}""" for table, key, amount_column, _ in STAGES
)

_STAGE_COUNTS = _union(
    f"""SELECT {stage_no} AS stage_no, '{table}' AS stage, count(*) FILTER (WHERE NOT dropped) AS kept,
               count(*) FILTER (WHERE faults <> []) AS faulty,
               min(src_seq) FILTER (WHERE faults <> []) AS first_faulty
        FROM screened_{table}"""
    for stage_no, (table, *_) in enumerate(STAGES, start=1)
)

MIGRATE_STRICT = f"""{_build_migration_ctes()}
SELECT stage_no, stage,
       CASE WHEN stage_no = stop THEN 'failed' WHEN stage_no > stop THEN 'not_run'
            ELSE 'committed' END AS state,
       if(state = 'committed', kept, 0) AS stored_rows,
       if(state = 'failed', faulty, NULL) AS faulty_rows,
       if(state = 'failed', first_faulty, NULL) AS first_src_seq,
       if(state = 'failed', -20000 - stage_no, NULL) AS error_code,
       if(state = 'failed', -20005, NULL) AS run_error_code
FROM (SELECT *, min(stage_no) FILTER (WHERE faulty > 0) OVER () AS stop FROM ({_STAGE_COUNTS}))
"""

_VALIDATION_RESULTS = _union(
    f"SELECT batch, {stage_no} AS stage_no, faults <> [] AS faulty, dropped FROM screened_{table}"
    for stage_no, (table, *_) in enumerate(STAGES, start=1)
)

MIGRATE_EACH_EXTRACT = f"""{_build_migration_ctes(batch="extract_id")},
verdicts AS (
    SELECT *, min(stage_no) FILTER (WHERE faulty) OVER (PARTITION BY batch) AS stop,
           NOT dropped AND stage_no < coalesce(stop, 5) AS loads
    FROM ({_VALIDATION_RESULTS}))
SELECT batch AS extract_id, count(*) FILTER (WHERE stage_no = 4) AS staged_rows,
       {[table for table, *_ in STAGES]}[stop] AS failed_stage, -20000 - stop AS error_code,
       count(*) FILTER (WHERE loads AND stage_no = 1) AS suppliers_loaded,
       count(*) FILTER (WHERE loads AND stage_no = 2) AS orders_loaded,
       count(*) FILTER (WHERE loads AND stage_no = 3) AS lines_loaded,
       count(*) FILTER (WHERE loads AND stage_no = 4) AS invoices_loaded
FROM verdicts
GROUP BY batch, stop
"""

PUBLISH_MIGRATION = f"{_build_migration_ctes()}, tallies AS ({_STAGE_COUNTS})" + _union(
    f"""SELECT '{table}' AS table_name, sum(faulty) = 0 AS published,
               if(sum(faulty) = 0, (SELECT count(*) FROM new_{table}),
                  (SELECT count(*) FROM {table})) AS visible_rows
        FROM tallies""" for table, *_ in STAGES
)

REJECTION_ROOT_CAUSES = f"""{_build_migration_ctes()},
lost_headers AS (
    SELECT h.src_seq, h.order_ref, h.dropped,
           CASE WHEN h.dropped THEN ['header_status', h.order_ref]
                WHEN named IS NULL THEN ['supplier_not_loaded', s.supplier_name]
                WHEN named > 1 THEN ['ambiguous_supplier', s.supplier_name]
                ELSE ['header_value', h.order_ref] END AS blame
    FROM screened_purchase_orders h JOIN staged s USING (src_seq)
    LEFT JOIN (SELECT supplier_name, count(*) AS named FROM new_suppliers GROUP BY ALL)
        USING (supplier_name)
    WHERE h.dropped OR h.faults <> []),
lost_lines AS (
    SELECT l.src_seq,
           CASE (SELECT count(*) FROM new_purchase_orders o WHERE o.order_ref = l.header)
               WHEN 0 THEN coalesce(
                   (SELECT min_by(h.blame, h.src_seq) FROM lost_headers h
                    WHERE h.order_ref = l.header),
                   ['missing_header', l.header])
               WHEN 1 THEN ['line_value', l.order_line_ref]
               ELSE ['repeated_header', l.header] END AS blame
    FROM (SELECT *, left(order_line_ref, 5) AS header FROM screened_order_lines) l
    WHERE l.faults <> [])
SELECT blame[1] AS cause, blame[2] AS subject, count(*) FILTER (WHERE is_order) AS rejected_orders,
       count(*) FILTER (WHERE NOT is_order) AS rejected_lines, min(src_seq) AS first_src_seq
FROM (SELECT src_seq, blame, true AS is_order FROM lost_headers WHERE NOT dropped
      UNION ALL SELECT src_seq, blame, false FROM lost_lines)
GROUP BY ALL
"""
