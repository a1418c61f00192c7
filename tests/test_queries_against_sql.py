"""Compare each built-in query with its DuckDB reference SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from orderloom.catalog import all_queries
from orderloom.plans.migration.duckdb_sql import MIGRATION_FAULTS
from tests.support import bag, run_duckdb_query

QUERIES = all_queries()

# Approximate, ML and fuzzy-matching queries, whose result quality is tested elsewhere.
INEXACT_QUERIES = {
    "approx_heavy_keys",
    "approx_invoice_quantiles",
    "approx_monthly_distincts",
    "estimate_line_amounts",
    "ledger_supplier_mapping",
    "migrate_with_golden_suppliers",
    "predict_invoice_lag",
    "predict_invoice_pending",
    "repaired_staging",
    "similar_supplier_names",
    "suggest_value_repairs",
    "supplier_aliases",
    "supplier_golden_records",
    "supplier_segments",
    "supplier_spend_backtest",
    "supplier_spend_forecast",
}


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.rpartition(".")[0] + ".duckdb_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases' queries concurrently, since small queries leave cores idle."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_query_gives_the_rows_of_its_statement
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_rows_of_its_statement(request, results, name, folder):
    actual, plan = results[name, folder].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert actual.num_rows > 0 or folder != "sample_dir"
    if name in INEXACT_QUERIES:
        assert get_reference_sql(name) is None
        assert actual.num_rows > 0 or folder == "empty_dir"
        return
    reference_sql = get_reference_sql(name)
    if name == "migration_rejects":
        assert actual["detail"].null_count == 0
        actual = actual.drop_columns("detail")
        reference_sql = MIGRATION_FAULTS
    expected = run_duckdb_query(request.getfixturevalue(folder), reference_sql)
    assert actual.column_names == expected.column_names
    assert bag(actual) == bag(expected)
