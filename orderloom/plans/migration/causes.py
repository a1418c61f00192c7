"""Root cause analysis of rejected headers and lines.

Most rejections cascade from upstream: a supplier with two addresses causes all its orders to be
rejected, which in turn rejects all their lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import header_ref, is_header
from orderloom.functions.statuses import status_code
from orderloom.model import LINES, ORDERS, ORDER_STATUSES
from orderloom.operators.joins import lookup


def summarize_root_causes(staging: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count rejected orders and lines by `cause` and `subject`.

    The subject is a supplier name for `ambiguous_supplier` and `supplier_not_loaded`, a header
    reference for `header_value`, `header_status`, `repeated_header` and `missing_header`, and a
    line reference for `line_value`. Each row is counted once, under the cause furthest upstream.
    """
    is_lookup_failure = f"column_name IN ('{ORDERS.parent.key}', '{LINES.parent.key}')"
    rejected = (
        rejects.filter(F.col("stage").isin(ORDERS.name, LINES.name))
        .groupBy("src_seq")
        .agg(F.expr(f"max(rule) FILTER (WHERE {is_lookup_failure}) AS lookup_rule"))
        .join(staging.select("src_seq", "order_ref", "supplier_name"), "src_seq")
        .withColumn("header_ref", header_ref("order_ref"))
    )
    orders = rejected.filter(is_header("order_ref")).selectExpr(
        "src_seq",
        "header_ref",
        """CASE lookup_rule WHEN 'ambiguous_lookup' THEN 'ambiguous_supplier'
                            WHEN 'not_null' THEN 'supplier_not_loaded'
                            ELSE 'header_value' END AS cause""",
        "IF(lookup_rule IS NULL, header_ref, supplier_name) AS subject",
    )
    lines = _get_line_rejection_causes(
        rejected.filter(~is_header("order_ref")), orders, staging
    )
    return (
        orders.selectExpr("src_seq", "cause", "subject", "true AS is_order")
        .union(lines.selectExpr("src_seq", "cause", "subject", "false"))
        .groupBy("cause", "subject")
        .agg(
            F.expr("count_if(is_order) AS rejected_orders"),
            F.expr("count_if(NOT is_order) AS rejected_lines"),
            F.expr("min(src_seq) AS first_src_seq"),
        )
    )


def _get_line_rejection_causes(
    lines: DataFrame, rejected_orders: DataFrame, staging: DataFrame
) -> DataFrame:
    """Assign each line a cause; orphaned lines inherit that of their earliest unloaded header."""
    has_unknown_status = status_code("order_status", ORDER_STATUSES).isNull()
    dropped_headers = staging.filter(
        is_header("order_ref") & has_unknown_status
    ).selectExpr(
        "src_seq",
        "order_ref AS header_ref",
        "'header_status' AS cause",
        "order_ref AS subject",
    )
    header_causes = (
        rejected_orders.union(dropped_headers)
        .groupBy("header_ref")
        .agg(F.expr("min_by(struct(cause, subject), src_seq) AS lost"))
    )
    return lookup(lines, header_causes, ["header_ref"]).selectExpr(
        "src_seq",
        """CASE lookup_rule WHEN 'ambiguous_lookup' THEN 'repeated_header'
                            WHEN 'not_null' THEN coalesce(lost.cause, 'missing_header')
                            ELSE 'line_value' END AS cause""",
        """CASE lookup_rule WHEN 'ambiguous_lookup' THEN header_ref
                            WHEN 'not_null' THEN IF(lost IS NULL, header_ref, lost.subject)
                            ELSE order_ref END AS subject""",
    )
