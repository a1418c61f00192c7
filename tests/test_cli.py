"""End-to-end CLI tests, from file ingestion to reporting."""

import csv

import pytest

from orderloom.catalog import all_queries
from orderloom.cli import main
from orderloom.model import RAW_COLUMNS
from tests.example import build_example_rows
from tests.support import bag, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_ingested_csv_produces_expected_reports(store, migrated, tmp_path, capsys):
    csv_path = tmp_path / "orders.csv"
    with csv_path.open("w", newline="") as file:
        writer = csv.DictWriter(file, RAW_COLUMNS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(sorted(build_example_rows(), key=lambda row: row["src_seq"]))
        file.write("a line that was cut off\n")
    target_args = ["--target", store.folder.path]

    assert main(["ingest", str(csv_path), *target_args]) == 0
    assert main(["migrate", "--strict", *target_args]) == 0
    assert main(["report", *target_args]) == 0
    assert bag(store.read("order_summary")) == bag(migrated.read("order_summary"))

    assert (
        main(
            [
                "sql",
                "SELECT invoice_action(2), money_text(clean_amount('l2OO'))",
                *target_args,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "malformed_lines: 1 rows" in stdout
    assert "purchase_orders: 5 loaded, 0 rejected, 1 dropped" in stdout
    assert "To follow up" in stdout and "1,200.00" in stdout

    assert main(["withdraw", "unheard-of", *target_args]) == 1
    assert main(["withdraw", "initial", *target_args]) == 0
    assert main(["migrate", "--append", "again", "--fresh-keys", *target_args]) == 0
    assert {row.order_id for row in store.read("purchase_orders").collect()} == {
        6,
        7,
        8,
        9,
        10,
    }
    assert "order_summary" not in store.snapshot()


def test_failed_commands_exit_nonzero_with_error_message(store, small_dir, capsys):
    path_args = ["--data", small_dir, "--target", store.folder.path]
    assert main(["migrate", "--strict", "--in-stages", *path_args]) == 1
    assert main(["publish", *path_args]) == 1
    assert main(["report", *path_args[2:]]) == 1
    stderr = capsys.readouterr().err
    assert (
        "-20005" in stderr and "break a constraint" in stderr and "no table" in stderr
    )
    assert "invoices" not in store.snapshot()


def test_published_ledger_can_be_updated_compacted_and_exported(store, small_dir):
    path_args = ["--data", small_dir, "--target", store.folder.path]
    assert main(["publish", "--skip-faulty", *path_args]) == 0
    published_count = store.read("purchase_orders").count()
    assert main(["audit", *path_args[2:]]) == main(["report", *path_args[2:]]) == 0
    assert main(["update", "--purge-orphans", *path_args]) == 0
    assert (
        "order_summary" not in store.snapshot() and main(["audit", *path_args[2:]]) == 1
    )
    updated_rows = bag(store.read("purchase_orders"))
    assert updated_rows.total() > published_count

    assert main(["compact", "purchase_orders", *path_args[2:]]) == 0
    assert bag(store.read("purchase_orders")) == updated_rows

    assert main(["export", "1", *path_args[2:]]) == 0
    assert main(["compact", "orders_by_month", *path_args[2:]]) == 0
    assert (
        main(["export", "2", "--period", "2022-01-01", "2022-06-30", *path_args[2:]])
        == 0
    )
    assert (
        bag(store.read("orders_by_month").drop("export_no", "order_month"))
        == updated_rows
    )


def test_stream_resumes_from_existing_target(store, small_dir):
    for _ in range(2):
        assert (
            main(
                ["stream", "totals", "--data", small_dir, "--target", store.folder.path]
            )
            == 0
        )
    assert store.snapshot().version == 1 and collect_rows(store.read("supplier_totals"))


def test_queries_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    output_path = str(tmp_path / "actions")
    assert (
        main(["query", "invoice_action", "--data", small_dir, "--output", output_path])
        == 0
    )
    assert bag(spark.read.parquet(output_path)) == bag(
        all_queries()["invoice_action"](spark, small_dir)
    )
