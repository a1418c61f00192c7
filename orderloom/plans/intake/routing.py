"""Split the flat staging table into header, line and unrouted rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import HEADER, LINE, UNROUTED, header_ref, row_kind
from orderloom.operators.joins import lookup
from orderloom.sources.store import Snapshot, Store

ROUTED_TABLES = {kind: f"{kind}_rows" for kind in (HEADER, LINE, UNROUTED)}


def route(staging: DataFrame, target: Store) -> None:
    """Write `header_rows`, `line_rows` and `unrouted_rows`, with all columns, in one pass."""
    routed = staging.withColumns(
        {"row_kind": row_kind("order_ref"), "header_ref": header_ref("order_ref")}
    )
    columns_by_table = dict.fromkeys(ROUTED_TABLES.values(), routed.columns)
    with target.begin() as transaction:
        transaction.drop(*columns_by_table)
        transaction.append_split(routed, "concat(row_kind, '_rows')", columns_by_table)


def with_header_counts(snapshot: Snapshot) -> DataFrame:
    """Return all routed rows with `header_count` (0: orphan line, 2 or more: duplicate header)."""
    headers, lines, unrouted = map(snapshot.read, ROUTED_TABLES.values())
    counts = headers.groupBy("header_ref").agg(F.expr("count(*) AS header_count"))
    with_counts = lookup(headers.union(lines), counts, ["header_ref"]).fillna(
        {"header_count": 0}
    )
    return with_counts.unionByName(unrouted, allowMissingColumns=True)
