"""Tests for supplier fuzzy matching and golden records. Suppliers and contacts are fictional."""

from collections import Counter
from datetime import datetime

import pytest

from orderloom.model import ORDERS, SUPPLIER_VALUE_COLUMNS
from orderloom.plans.migration import runner
from orderloom.plans.suppliers.golden import build_golden_suppliers
from orderloom.plans.suppliers.queries import similar_supplier_names
from orderloom.sources.tables import read_staging, read_table
from tests.support import bag, run_duckdb_query, create_dataframe

SUPPLIER_COLUMNS = [
    "supplier_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
]
STAGING_ROWS = [
    *[("Arvo Tools Ltd", "1 Quay St", "4O6 1938", "sales@arvo.example")] * 3,
    ("ARVO  TOOLS LTD ", None, None, None),
    ("Avro Tools Ltd", "1 QUAY ST", None, None),
    ("Arvo Tools Ltd; care of the harbour office", None, None, "Sales@arvo.example"),
    *[("Arvo Tools Ltd", None, "n/a", "sales at arvo")] * 9,
    ("Arvo Pools Ltd", "7 Spa Rd", "5550001", None),
    ("Birch Catering", "2 Mill Rd", "4061938", "sales@arvo.example"),
    (None, "nowhere", "4061938", None),
]
FEED_ROWS = [(1, "9 New St"), (2, "9 New St"), (3, "9 Nwe St"), (3, "9 Nwe St")]


@pytest.fixture(scope="module")
def golden(spark):
    staging_rows = [
        {"src_seq": n, **dict(zip(SUPPLIER_COLUMNS, row))}
        for n, row in enumerate(STAGING_ROWS)
    ]
    feed_rows = [
        {"entry_id": n, "entered_at": datetime(2023, 4, n), "supp_address": address}
        | {"supplier_name": "Arvo Tools Ltd"}
        for n, address in FEED_ROWS
    ]
    return build_golden_suppliers(
        create_dataframe(spark, "order_staging", staging_rows),
        create_dataframe(spark, "order_feed", feed_rows),
        create_dataframe(
            spark,
            "suppliers",
            [(40, "arvo tools ltd", "Ana Roy", "", None, "4061938", None)],
        ),
    )


def test_merges_name_variants_but_not_distinct_suppliers(golden):
    alias_counts = Counter(alias.supplier_name for alias in golden.aliases.collect())
    assert alias_counts == {
        "Arvo Tools Ltd": 5,
        "Arvo Pools Ltd": 1,
        "Birch Catering": 1,
    }


def test_golden_record_selects_best_value_per_column(golden):
    assert bag(
        golden.records.select(*SUPPLIER_VALUE_COLUMNS, "ledger_supplier_id")
    ) == Counter(
        [
            (
                "Arvo Tools Ltd",
                "Ana Roy",
                "9 New St",
                "4061938",
                None,
                "sales@arvo.example",
                40,
            ),
            ("Arvo Pools Ltd", None, "7 Spa Rd", "5550001", None, None, None),
            ("Birch Catering", None, "2 Mill Rd", "4061938", None, None, None),
        ]
    )


def test_flags_name_conflicts_without_mixing_values_and_maps_all_ledger_ids(
    spark, golden
):
    harbour_supplier = (
        "Delta Ltd",
        None,
        "1 Quay St",
        "4061938",
        None,
        "delta@harbour.example",
    )
    hills_supplier = (
        "Delta Ltd",
        "Ben Li",
        "9 Hill Rd",
        "5550001",
        "5550002",
        "info@hills.example",
    )
    suppliers_df = create_dataframe(
        spark,
        "suppliers",
        [(1, *hills_supplier), (2, *harbour_supplier), (3, "Elm Ltd"), (4, " ")],
    )
    staging_rows = [
        {
            "src_seq": 1,
            **dict(
                zip(SUPPLIER_COLUMNS, [value for value in harbour_supplier if value])
            ),
        }
    ]
    staging_df = create_dataframe(spark, "order_staging", staging_rows)
    feed_df = create_dataframe(spark, "order_feed", [])
    resolved = build_golden_suppliers(staging_df, feed_df, suppliers_df)

    conflicts_df = resolved.records.filter("conflicting").select(
        "ledger_supplier_id", *SUPPLIER_VALUE_COLUMNS
    )
    assert bag(conflicts_df) == Counter([(2, *harbour_supplier)])
    assert bag(resolved.of_ledger(suppliers_df).drop("supplier_name")) == Counter(
        [(n, "Delta Ltd", 2, True) for n in (1, 2)]
        + [(3, "Elm Ltd", 3, False), (4, *[None] * 3)]
    )
    assert golden.records.filter("conflicting").isEmpty()


def test_rewritten_staging_has_no_ambiguous_suppliers(spark, store, sample_dir):
    staging_df = read_staging(spark, sample_dir)
    other_sources = (
        read_table(spark, sample_dir, name) for name in ("order_feed", "suppliers")
    )
    rewritten_df = build_golden_suppliers(staging_df, *other_sources).rewrite(
        staging_df
    )
    assert (
        rewritten_df.columns == staging_df.columns
        and rewritten_df.count() == staging_df.count()
    )

    violated_rules, migrated_orders = [], []
    for df in (staging_df, rewritten_df):
        runner.migrate(df, store, through=ORDERS)
        violated_rules.append(
            {row.rule for row in store.read(runner.REJECTS_TABLE).collect()}
        )
        migrated_orders.append(
            {row.src_seq for row in store.read(ORDERS.name).collect()}
        )
    assert violated_rules[0] - violated_rules[1] >= {"ambiguous_lookup", "unique"}
    assert migrated_orders[0] < migrated_orders[1]


ALL_NAME_PAIRS_SQL = """
WITH names AS (
    SELECT DISTINCT translate(regexp_replace(trim(supplier_name, ' '), ' +', ' ', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM (SELECT supplier_name FROM order_staging UNION SELECT supplier_name FROM suppliers)
), single_bytes AS (
    SELECT name, translate(name, 'ÉéÈè', 'abcd') AS bytes FROM names WHERE name <> ''
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.bytes, b.bytes) AS distance
FROM single_bytes a JOIN single_bytes b ON a.name < b.name WHERE distance <= 2
"""


def test_similar_supplier_names_matches_all_pairs_comparison(spark, sample_dir):
    expected = bag(run_duckdb_query(sample_dir, ALL_NAME_PAIRS_SQL))
    assert expected and bag(similar_supplier_names(spark, sample_dir)) == expected
