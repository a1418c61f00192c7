"""DuckDB reference queries for the intake jobs, using views named after the input tables."""

from orderloom.functions.duckdb_sql import (
    FEED,
    INVOICE_STATUS_ID,
    ORDER_STATUS_ID,
    ROW_KIND,
    STAGING,
    RAW_COLUMNS,
    amount,
    day,
    display_phone,
    is_filled,
    is_email,
    is_number,
    phone,
    repaired_contact,
)

_union = "\nUNION ALL\n".join


def _unpivot_sql(*columns: str) -> str:
    return _union(
        f"SELECT src_seq, {ROW_KIND} AS row_kind, '{name}' AS column_name, {name} AS v "
        f"FROM {STAGING}"
        for name in columns
    )


ROUTE_HEADER_LINE = f"""
SELECT *, CASE WHEN header_ref IS NOT NULL
          THEN count(*) FILTER (WHERE row_kind = 'header') OVER (PARTITION BY header_ref)
          END AS header_count
FROM (SELECT src_seq, order_ref, {ROW_KIND} AS row_kind,
             CASE WHEN row_kind <> 'unrouted' THEN left(order_ref, 5) END AS header_ref
      FROM {STAGING})
"""

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 17) + "$"
_FIELDS = ", ".join(
    f"""nullif(if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in RAW_COLUMNS
)

STAGING_CSV_INGEST = f"""
SELECT record_id, file_name, line_no, regexp_matches(raw_line, '{_CSV_LINE_PATTERN}') AS well_formed, {_FIELDS}
FROM (SELECT *, regexp_extract(raw_line, '{_CSV_LINE_PATTERN}', {RAW_COLUMNS}) AS f FROM staging_csv)
WHERE line_no <> 1 AND raw_line <> ''
"""

CLEAN_AMOUNTS = f"""
SELECT src_seq, column_name, {amount("v")} AS amount,
       CASE WHEN NOT {is_number("v")} THEN 'unparseable' WHEN amount IS NULL THEN 'overflow'
            ELSE 'ok' END AS outcome
FROM ({_unpivot_sql("order_total_amount", "order_line_amount", "invoice_amount")})
WHERE {is_filled("v")}
"""

CLEAN_DATES = f"""
SELECT src_seq, column_name, {day("v")} AS parsed_date, parsed_date IS NOT NULL AS is_valid
FROM ({_unpivot_sql("order_date", "invoice_date")})
WHERE {is_filled("v")}
"""

SPLIT_CONTACT_NUMBERS = f"""
SELECT src_seq, {repaired_contact("supp_contact_number")} AS repaired,
       {phone(1)} AS supp_contact_1, {phone(2)} AS supp_contact_2
FROM {STAGING}
"""

VALIDATE_EMAILS = f"""
SELECT supp_email, {is_email("supp_email")} AS is_valid, count(*) AS row_count,
       min(src_seq) AS first_src_seq
FROM order_staging WHERE supp_email <> '' GROUP BY supp_email
"""

SQL_SCALAR_FUNCTIONS = f"""
SELECT entry_id, {repaired_contact("supp_contact_number")} AS repaired_contact,
       {display_phone(phone(1))} AS display_contact,
       {amount("f.invoice_amount")} AS invoice_amount, {day("f.invoice_date")} AS invoice_date,
       {is_email("supp_email")} AS email_is_valid
FROM {FEED} f
"""

STAGING_PROFILE = f"""
SELECT row_kind, column_name, count(*) AS row_count, count(*) - count(v) AS missing_count,
       count(DISTINCT v) AS distinct_count,
       count(*) FILTER (WHERE v LIKE ' %' OR v LIKE '% ') AS padded_count,
       count(*) FILTER (WHERE regexp_matches(v, '[^[:ascii:]]')) AS non_ascii_count,
       max(strlen(v))::INTEGER AS max_bytes
FROM ({_unpivot_sql(*RAW_COLUMNS)})
GROUP BY row_kind, column_name
"""

_LOSSES = {
    "unrouted_row": "coalesce(length(order_ref), 0) < 5",
    "header_status": f"length(order_ref) = 5 AND {ORDER_STATUS_ID} IS NULL",
    "header_invoice": f"length(order_ref) = 5 AND concat({', '.join(RAW_COLUMNS[-6:])}) <> ''",
    "invoice_status": (
        f"length(order_ref) > 5 AND invoice_status IS NOT NULL AND {INVOICE_STATUS_ID} IS NULL"
    ),
    "invoice_amount": (
        f"length(order_ref) > 5 AND {is_filled('invoice_amount')} "
        f"AND NOT {is_number('invoice_amount')}"
    ),
    "long_phone": "strlen(supp_contact_number) > 50",
    "third_phone": (
        "strlen(supp_contact_number) <= 50 "
        "AND len(regexp_extract_all(supp_contact_number, '[^,]+')) >= 3"
    ),
}

MIGRATION_SILENT_LOSSES = _union(
    f"SELECT src_seq, '{loss}' AS loss, extract_id FROM {STAGING} WHERE {condition}"
    for loss, condition in _LOSSES.items()
)
