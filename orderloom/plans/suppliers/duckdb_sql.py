"""Brute-force DuckDB SQL equivalents of the exact supplier jobs, run against the input tables."""

from orderloom.functions.duckdb_sql import (
    FEED,
    CLEANSED_SUPPLIER_COLUMNS,
    STAGING,
    SUPPLIER_COLUMNS,
    is_email,
)

SUPPLIER_IDENTITY_CLUSTERS = rf"""
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT src_seq, {CLEANSED_SUPPLIER_COLUMNS} FROM {STAGING} WHERE supplier_name IS NOT NULL
), names AS (
    SELECT supplier_name, min(src_seq) AS id FROM mentions GROUP BY supplier_name
), contacts AS MATERIALIZED (
    SELECT supplier_name, lower(supp_email) AS contact FROM mentions WHERE {is_email("supp_email")}
    UNION
    SELECT * FROM (SELECT supplier_name, unnest([supp_contact_1, supp_contact_2]) AS phone
                   FROM mentions)
    WHERE regexp_full_match(phone, '\d{{7,8}}')
), reached AS (
    SELECT supplier_name, id FROM names
    UNION
    SELECT other.supplier_name, r.id
    FROM reached r
    JOIN contacts own ON own.supplier_name = r.supplier_name
    JOIN contacts other ON other.contact = own.contact
)
SELECT c.supplier_name, cluster_id, names.supplier_name AS cluster_name,
       count(*) OVER (PARTITION BY cluster_id) AS name_count
FROM (SELECT supplier_name, min(id) AS cluster_id FROM reached GROUP BY supplier_name) c
JOIN names ON names.id = cluster_id
"""

_DETAIL_COLUMNS = SUPPLIER_COLUMNS.removeprefix("supplier_name, ")

SUPPLIER_DETAIL_HISTORY = f"""
WITH flagged AS (
    SELECT *, [{_DETAIL_COLUMNS}] IS DISTINCT FROM lag([{_DETAIL_COLUMNS}])
                  OVER (PARTITION BY supplier_name ORDER BY entered_at, entry_id) AS differs
    FROM (SELECT entry_id, entered_at, {CLEANSED_SUPPLIER_COLUMNS} FROM {FEED})
    WHERE supplier_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE differs)
                  OVER (PARTITION BY supplier_name ORDER BY entered_at, entry_id) AS version_no
    FROM flagged
)
SELECT supplier_name, version_no, {_DETAIL_COLUMNS}, min(entered_at) AS valid_from,
       lead(min(entered_at)) OVER (PARTITION BY supplier_name ORDER BY version_no) AS valid_to,
       count(*) AS entry_count
FROM numbered
GROUP BY supplier_name, version_no, {_DETAIL_COLUMNS}
"""
