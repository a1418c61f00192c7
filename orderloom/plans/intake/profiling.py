"""Profile a staging table for data quality issues and key skew before migration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import is_number
from orderloom.functions.contacts import MAX_CONTACT_BYTES
from orderloom.functions.references import HEADER, LINE, UNROUTED, header_ref, row_kind
from orderloom.functions.statuses import status_code
from orderloom.functions.text import is_filled
from orderloom.model import (
    INVOICE_STATUSES,
    ORDER_STATUSES,
    RAW_COLUMNS,
    RAW_INVOICE_COLUMNS,
)

_ANY_INVOICE_VALUE = f"coalesce({', '.join(RAW_INVOICE_COLUMNS)}) IS NOT NULL"
_UNPARSEABLE_AMOUNT = (
    f"{is_filled.sql('invoice_amount')} AND NOT {is_number.sql('invoice_amount')}"
)
_LONG_PHONE = f"octet_length(supp_contact_number) > {MAX_CONTACT_BYTES}"

SILENT_LOSSES = {
    "unrouted_row": f"kind = '{UNROUTED}'",
    "header_status": f"kind = '{HEADER}' AND order_code IS NULL",
    "header_invoice": f"kind = '{HEADER}' AND {_ANY_INVOICE_VALUE}",
    "invoice_status": f"kind = '{LINE}' AND invoice_status IS NOT NULL AND invoice_code IS NULL",
    "invoice_amount": f"kind = '{LINE}' AND {_UNPARSEABLE_AMOUNT}",
    "long_phone": _LONG_PHONE,
    "third_phone": f"NOT {_LONG_PHONE} AND supp_contact_number RLIKE '^,*([^,]++,++){{2}}[^,]'",
}

# Number of groups of adjacent rows used to pre-aggregate sketches before the final merge.
_SKETCH_GROUPS = 256


def find_silent_losses(staging: DataFrame) -> DataFrame:
    """Report each row or value that the migration would drop without recording an error."""
    classified = staging.withColumns(
        {
            "kind": row_kind("order_ref"),
            "order_code": status_code("order_status", ORDER_STATUSES),
            "invoice_code": status_code("invoice_status", INVOICE_STATUSES),
        }
    )
    loss_exprs = ", ".join(
        f"IF({condition}, '{loss}', NULL)" for loss, condition in SILENT_LOSSES.items()
    )
    exploded = classified.selectExpr(
        "src_seq", f"explode(array({loss_exprs})) AS loss", "extract_id"
    )
    return exploded.filter("loss IS NOT NULL")


def profile_columns(staging: DataFrame) -> DataFrame:
    """Compute null, distinct, padded and non-ASCII counts and max bytes per row kind and column.

    Rows are counted per value first, so each distinct value is inspected once.
    """
    value_counts = (
        staging.withColumn("row_kind", row_kind("order_ref"))
        .unpivot("row_kind", RAW_COLUMNS, "column_name", "text")
        .groupBy("row_kind", "column_name", "text")
        .agg(F.expr("count(*) AS copies"))
    )
    return value_counts.groupBy("row_kind", "column_name").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(text IS NULL, copies, 0)) AS missing_count"),
        F.expr("count(text) AS distinct_count"),
        F.expr("sum(IF(text <> trim(text), copies, 0)) AS padded_count"),
        F.expr(
            "sum(IF(octet_length(text) > length(text), copies, 0)) AS non_ascii_count"
        ),
        F.expr("max(octet_length(text)) AS max_bytes"),
    )


def find_hot_keys(staging: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find supplier names and header references that occur in at least `min_fraction` of rows.

    A single pass builds fixed-size frequent-item sketches, so raw values are not shuffled. The
    estimation error is below `0.25 * min_fraction` of the row count. With a cutoff of
    `0.75 * min_fraction`, every value reaching `min_fraction` is reported, and none below half of it.
    """
    max_items_tracked = math.ceil(20 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    keys = staging.select(
        F.expr(f"pmod(shiftright(src_seq, 20), {_SKETCH_GROUPS}) AS sketch_group"),
        "supplier_name",
        header_ref("order_ref").alias("header_ref"),
    ).unpivot("sketch_group", None, "key_name", "key_value")
    sketches = keys.groupBy("key_name", "sketch_group").agg(
        F.expr(f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS seen"),
    )
    merged = sketches.groupBy("key_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(seen) AS seen"),
    )
    return (
        merged.selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"item IS NOT NULL AND count >= seen * {0.75 * min_fraction}")
        .selectExpr("key_name", "item AS key_value", "count AS row_estimate")
    )
