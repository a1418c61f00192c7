"""Dry-run a strict migration of every delivered extract in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import is_header, is_line
from orderloom.model import LEDGER_TABLES, ORDER_STATUSES
from orderloom.operators.joins import union_all
from orderloom.plans.migration import stages
from orderloom.sources.scratch import materialize

_SCOPE_COLUMNS = ["extract_id"]
_LOADED_COLUMNS = [
    "suppliers_loaded",
    "orders_loaded",
    "lines_loaded",
    "invoices_loaded",
]


def dry_run_each_extract(staging: DataFrame) -> DataFrame:
    """Report where a strict migration of each `extract_id` alone would fail and what it would load.

    A strict stage only runs if no earlier stage rejected a row. Its lookups can therefore use the
    candidate rows directly, so the four stages need no surrogate keys and run independently.
    """
    validation_results = union_all(
        validated.selectExpr(
            "extract_id", f"{stage_no} AS stage_no", "faults", "dropped"
        )
        for stage_no, validated in enumerate(_validate_stages(staging), start=1)
    )
    extract_stats = validation_results.groupBy("extract_id").agg(
        F.expr(f"count_if(stage_no = {len(LEDGER_TABLES)}) AS staged_rows"),
        F.expr("min(stage_no) FILTER (WHERE faults IS NOT NULL) AS failed_no"),
        *(
            F.expr(f"count_if(stage_no = {stage_no} AND NOT dropped) AS {name}")
            for stage_no, name in enumerate(_LOADED_COLUMNS, start=1)
        ),
    )
    stage_tables = list(enumerate(LEDGER_TABLES, start=1))
    name_cases = " ".join(
        f"WHEN {stage_no} THEN '{table.name}'" for stage_no, table in stage_tables
    )
    code_cases = " ".join(
        f"WHEN {stage_no} THEN {table.error_code}" for stage_no, table in stage_tables
    )
    return extract_stats.selectExpr(
        "extract_id",
        "staged_rows",
        f"CASE failed_no {name_cases} END AS failed_stage",
        f"CASE failed_no {code_cases} END AS error_code",
        *(
            f"IF(failed_no <= {stage_no}, 0, {name}) AS {name}"
            for stage_no, name in enumerate(_LOADED_COLUMNS, start=1)
        ),
    )


def _validate_stages(staging: DataFrame) -> list[DataFrame]:
    candidates = materialize(
        stages.supplier_candidates(staging, _SCOPE_COLUMNS), "supplier-candidates"
    )
    suppliers = candidates.withColumnRenamed("src_seq", "supplier_id")
    has_known_status = F.col("order_status").isin(*ORDER_STATUSES.values())
    orders = staging.filter(is_header("order_ref") & has_known_status)
    # Once all lines have loaded, an invoice matches a line exactly when it comes from a line row.
    is_not_line = F.expr(f"{is_line.sql('order_line_ref')} IS NOT TRUE")
    return [
        stages.validate_suppliers(candidates, scope=_SCOPE_COLUMNS),
        stages.screen_orders(staging, suppliers, _SCOPE_COLUMNS),
        stages.screen_lines(
            staging, orders.withColumnRenamed("src_seq", "order_id"), _SCOPE_COLUMNS
        ),
        stages.validate_invoice_candidates(staging).withColumn("dropped", is_not_line),
    ]
