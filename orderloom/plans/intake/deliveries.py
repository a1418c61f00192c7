"""Ingest raw CSV lines into a staging table."""

from pyspark.sql import DataFrame

from orderloom.model import RAW_COLUMNS
from orderloom.sources.delivered import parse_lines
from orderloom.sources.store import Store

STAGING = "order_staging"
MALFORMED = "malformed_lines"
LINEAGE_COLUMNS = ["record_id", "file_name", "line_no"]


def ingest_lines(lines: DataFrame, target: Store) -> None:
    """Write well-formed lines to `order_staging` and the rest to `malformed_lines`.

    Each file becomes one extract, so any migration can use the staging table directly.
    """
    parsed = parse_lines(lines, RAW_COLUMNS).selectExpr(
        *LINEAGE_COLUMNS,
        *RAW_COLUMNS,
        "record_id AS src_seq",
        "xxhash64(file_name) AS extract_id",
        "IF(well_formed, NULL, raw_line) AS raw_line",
    )
    table_columns = {
        STAGING: ["src_seq", "extract_id", *RAW_COLUMNS, *LINEAGE_COLUMNS],
        MALFORMED: [*LINEAGE_COLUMNS, "raw_line"],
    }
    destination = f"IF(raw_line IS NULL, '{STAGING}', '{MALFORMED}')"
    with target.begin() as transaction:
        transaction.drop(*table_columns)
        transaction.append_split(parsed, destination, table_columns)
