"""Type 2 slowly changing dimension (SCD2) history of supplier contact details."""

from pyspark.sql import DataFrame

from orderloom.functions.contacts import supplier_columns
from orderloom.model import ENTRY_ORDER, SUPPLIER_DETAIL_COLUMNS
from orderloom.operators.runs import collapse_runs

HISTORY_TABLE = "supplier_detail_history"


def build_detail_history(feed: DataFrame) -> DataFrame:
    """Build one version per run of identical details for each supplier name, in entry order.

    Reverting to earlier details starts a new version. The current version has a null `valid_to`.
    """
    entries = feed.filter("supplier_name IS NOT NULL").select(
        *ENTRY_ORDER, *supplier_columns()
    )
    runs = collapse_runs(
        entries.distinct(), "supplier_name", ENTRY_ORDER, SUPPLIER_DETAIL_COLUMNS
    )
    return runs.selectExpr(
        "supplier_name",
        "run_no AS version_no",
        *SUPPLIER_DETAIL_COLUMNS,
        "run_start.entered_at AS valid_from",
        "next_start.entered_at AS valid_to",
        "run_length AS entry_count",
    )
