"""Tests for ingestion, routing and repair suggestions. Corrupt lines and values are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.functions.amounts import clean_amount
from orderloom.model import RAW_COLUMNS
from orderloom.plans.intake import deliveries, routing
from orderloom.plans.intake.profiling import find_silent_losses
from orderloom.plans.intake.queries import repaired_staging
from orderloom.plans.intake.repairs import apply_repairs, suggest_repairs
from orderloom.sources.delivered import parse_lines, read_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import as_staging, read_staging
from tests.example import build_example_rows
from tests.support import bag, configured, create_dataframe, collect_rows, write_tables

CSV_PARSING_CASES = {
    "a, b ,": ("a", " b ", None),
    '"a,1","say ""hi""",""': ("a,1", 'say "hi"', None),
    '\\,"\\",""""': ("\\", "\\", '"'),
    '"' + 'x""' * 50_000 + '",,': ('x"' * 50_000, None, None),
    **dict.fromkeys(
        ["a,b", "a,b,c,d", "a;b;c", 'a,b"c,d', '"a"b,c,d', ' "a",b,c', 'a,b,"c']
    ),
}


def test_csv_line_parsing_is_all_or_nothing(spark):
    raw_rows = [
        (n, "f.csv", 2, line) for n, line in enumerate([*CSV_PARSING_CASES, "", None])
    ]
    lines_df = create_dataframe(
        spark, "staging_csv", [*raw_rows, (99, "f.csv", 1, "x,y,z")]
    ).repartition(1)
    assert {
        row.raw_line: (
            (row.x, row.y, row.z) if row.well_formed else row.x or row.y or row.z
        )
        for row in parse_lines(lines_df, ["x", "y", "z"]).collect()
    } == CSV_PARSING_CASES


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\r\n" for n in range(1, 301))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = read_lines(spark, str(tmp_path)).orderBy("record_id").collect()
    expected = [(f"{name}{n}", n) for name in ("a", "b") for n in range(1, 301)]
    assert [(line.raw_line, line.line_no) for line in lines] == expected
    assert [line.record_id for line in lines] == list(range(1, 601))


def test_ingest_stages_valid_lines_and_quarantines_malformed_lines(spark, store):
    valid_line = "PO001" + "," * 16
    lines = [
        (1, "a.csv", 2, valid_line),
        (2, "a.csv", 3, "cut,off"),
        (3, "b.csv", 2, valid_line),
    ]
    for _ in range(2):
        deliveries.ingest_lines(create_dataframe(spark, "staging_csv", lines), store)
    staging_df = store.read(deliveries.STAGING)
    assert sorted(collect_rows(staging_df.select("src_seq", "order_ref"))) == [
        (1, "PO001"),
        (3, "PO001"),
    ]
    assert staging_df.select("extract_id").distinct().count() == 2
    assert collect_rows(store.read(deliveries.MALFORMED)) == [
        (2, "a.csv", 3, "cut,off")
    ]


def test_external_table_gets_staging_schema_and_sequence_numbers(spark):
    column_exprs = {
        "order_total_amount": "id",
        "order_date": "DATE '2022-02-01'",
        "order_ref": "''",
    }
    external_df = spark.range(50).selectExpr(
        *(
            f"{column_exprs.get(name, 'NULL')} AS {name.upper()}"
            for name in reversed(RAW_COLUMNS)
        )
    )
    staging_df = as_staging(external_df.repartition(3))
    assert staging_df.dtypes == create_dataframe(spark, "order_staging", []).dtypes
    amounts_by_seq = dict(staging_df.select("src_seq", "order_total_amount").collect())
    assert sorted(map(int, amounts_by_seq.values())) == list(range(50))
    assert bag(staging_df.select("order_ref", "order_date")) == {
        (None, "01-02-2022"): 50
    }


def test_routes_each_row_to_exactly_one_table_with_all_columns(
    spark, store, awkward_dir
):
    staging_df = read_staging(spark, awkward_dir)
    routing.route(staging_df, store)
    tables = map(store.read, routing.ROUTED_TABLES.values())
    rows_per_table = [bag(table.select(staging_df.columns)) for table in tables]
    assert all(rows_per_table) and sum(rows_per_table, Counter()) == bag(staging_df)
    assert not any("" in row for rows in rows_per_table for row in rows)


def test_detects_silent_data_loss(spark):
    losses_df = find_silent_losses(
        create_dataframe(spark, "order_staging", build_example_rows())
    ).drop("extract_id")
    assert sorted(collect_rows(losses_df)) == [
        (12, "invoice_amount"),
        (12, "invoice_status"),
        (13, "header_status"),
        (14, "unrouted_row"),
    ]


def test_suggests_and_applies_repairs_for_data_entry_errors(spark):
    expected_repairs = {
        (2, "invoice_date"): ("2022-02-28", "28-02-2022"),
        (2, "order_line_amount"): ("Rs 6 000", "6000.00"),
        (3, "order_ref"): (" po001-2", "PO001-2"),
        (4, "order_date"): ("08/31/2022", "31-08-2022"),
        (5, "order_status"): ("Recieved", "Received"),
        (6, "invoice_status"): ("PENDING ", "Pending"),
        (8, "order_total_amount"): (None, "800.00"),
        (11, "order_date"): ("44691", "10-05-2022"),
        (13, "order_date"): ("12-MAY-99", None),
    }
    overrides = {src_seq: {} for src_seq, _ in expected_repairs}
    for (src_seq, name), (raw_value, _) in expected_repairs.items():
        overrides[src_seq][name] = raw_value
    # Uncorrupted copies with different references provide calibration data for the inference rules.
    calibration_rows = [
        {
            name: row[name].replace("PO", f"X{copy}")
            for name in RAW_COLUMNS
            if row.get(name)
        }
        | {"src_seq": 100 * copy + row["src_seq"]}
        for copy in range(1, 10)
        for row in build_example_rows({6: {"invoice_amount": "4400"}})
    ]
    staging_df = create_dataframe(
        spark, "order_staging", build_example_rows(overrides) + calibration_rows
    )
    suggestions_df = materialize(
        suggest_repairs(staging_df).filter("src_seq < 100"), "test"
    )
    suggested_repairs = {
        (row.src_seq, row.column_name): (row.typed_value, row.suggested_value)
        for row in suggestions_df.collect()
    }
    assert suggested_repairs.items() >= expected_repairs.items()
    existing_errors = {
        (12, "invoice_amount"),
        (12, "invoice_status"),
        (13, "order_status"),
    }
    assert suggested_repairs.keys() - expected_repairs.keys() == existing_errors | {
        (14, "order_ref")
    }

    expected_rows = {row.src_seq: row.asDict() for row in staging_df.collect()}
    for (src_seq, name), (raw_value, suggested_value) in suggested_repairs.items():
        expected_rows[src_seq][name] = suggested_value or raw_value
    repaired_rows = apply_repairs(staging_df, suggestions_df).collect()
    assert {row.src_seq: row.asDict() for row in repaired_rows} == expected_rows


def test_masked_value_recovery_rate_matches_confidence(spark, sample_dir):
    staging_df = read_staging(spark, sample_dir).withColumn(
        "true", clean_amount("order_line_amount")
    )
    rows = staging_df.toArrow().to_pylist()
    ground_truth = {}
    for row in Random(1).sample(
        [row for row in rows if row["true"] and row["order_ref"]], 300
    ):
        if len(ground_truth) % 2:
            ground_truth[row["src_seq"], "order_line_amount"] = str(row["true"])
            row["order_line_amount"] = "tbc"
        else:
            ground_truth[row["src_seq"], "order_ref"] = row["order_ref"]
            row["order_ref"] = None
    columns = ["src_seq", *RAW_COLUMNS]
    masked_df = create_dataframe(
        spark, "order_staging", [{name: row[name] for name in columns} for row in rows]
    )
    suggestions = (
        suggest_repairs(masked_df).filter("suggested_value IS NOT NULL").collect()
    )
    predictions = [
        row for row in suggestions if (row.src_seq, row.column_name) in ground_truth
    ]
    correct_count = sum(
        row.suggested_value == ground_truth[row.src_seq, row.column_name]
        for row in predictions
    )
    assert correct_count >= 0.85 * len(ground_truth)
    assert correct_count == pytest.approx(
        sum(row.confidence for row in predictions), rel=0.05
    )


def test_automatic_repairs_normalize_values_without_changing_meaning(spark, tmp_path):
    def make_line(order_ref: str | None, invoice_suffix: str, **overrides) -> dict:
        defaults = {
            "order_status": "Received",
            "order_line_amount": "5",
            "invoice_status": "Paid",
        }
        return (
            {"order_ref": order_ref, "invoice_reference": f"INV_{invoice_suffix}"}
            | defaults
            | overrides
        )

    def make_header(order_ref: str, status: str = "Open") -> dict:
        defaults = {"order_date": "1-1-2022", "order_total_amount": "5"}
        return {"order_ref": order_ref, "order_status": status} | defaults

    # Use enough paid lines that every inference has a confidence close to 1.
    order_refs = [f"A{n:04}" for n in range(300)]
    baseline_rows = [
        row
        for ref in order_refs
        for row in (make_header(ref), make_line(f"{ref}-1", f"{ref}.1"))
    ]
    cases = [
        (make_header("ZZZZ1", "OPEN"), {"order_status": "Open"}),
        (
            make_line("ZZZZ1-1", "ZZZZ1.1", invoice_status=" pending"),
            {"invoice_status": "Pending"},
        ),
        (make_line("ZZZZ1-2", "ZZZZ1.2", invoice_status="On hold"), {}),
        (make_line("ZZZZ1-3", "ZZZZ1.3", invoice_status="Unpaid"), {}),
        (make_line("ZZZZ1-4", "ZZZZ1.4", invoice_status=" "), {}),
        (
            make_line("ZZZZ1-5", "ZZZZ1.5", order_status="Canceled"),
            {"order_status": "Cancelled"},
        ),
        (make_line(None, "ZZZZ1.6"), {}),
        (make_line("ZZ1-7", "ZZZZ1.7"), {"order_ref": "ZZZZ1-7"}),
        (make_header("ZZZZ2"), {}),
        (make_line("QQQQ9-1", "QQQQ9.1"), {}),
        (make_header("53kte"), {"order_ref": "53KTE"}),
        (make_line("53KTE-1", "53KTE.1"), {}),
    ]
    raw_rows = baseline_rows + [row for row, _ in cases]
    rows = [
        row | {"src_seq": n, "supplier_name": "Alpha"} for n, row in enumerate(raw_rows)
    ]
    repairs = [{}] * len(baseline_rows) + [repair for _, repair in cases]
    expected_df = create_dataframe(
        spark, "order_staging", [row | repair for row, repair in zip(rows, repairs)]
    )
    assert bag(
        repaired_staging(spark, write_tables(tmp_path, order_staging=rows))
    ) == bag(expected_df)


def test_sequence_gaps_do_not_affect_suggestions(spark, small_dir):
    staging_df = read_staging(spark, small_dir)
    gapped_suggestions_df = suggest_repairs(
        staging_df.withColumn("src_seq", F.col("src_seq") * 20_000)
    )
    expected = bag(suggest_repairs(staging_df))
    assert any("row_above" in str(row) for row in expected)
    assert (
        bag(gapped_suggestions_df.withColumn("src_seq", F.expr("src_seq div 20000")))
        == expected
    )
