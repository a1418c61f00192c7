"""Tests for catalog queries against hand-computed results. All records and errors are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.catalog import all_queries
from orderloom.plans.reports.publishing import PHONE_FAULTS_TABLE
from tests.support import bag, collect_rows, write_tables

QUERIES = all_queries()
JAN, FEB, MAR, OCT = (date(2022, month, 1) for month in (1, 2, 3, 10))
NOON = datetime(2023, 4, 1, 12)
DAY = timedelta(days=1)

SUPPLIERS = [
    (1, "d'ARVO-tek", "Ana Roy", "1 Quay St", "4061938", "123", "ana@arvo.example"),
    (2, "Birch", None, None, None, None, "birch@"),
    (3, "Birch", None, "2 Mill Rd", "99", None, None),
]
# Orders 10 and 11 share an order_ref, and order 12 references a missing supplier.
ORDERS = [
    (10, "PO007", "chairs", Decimal(1200), 1, JAN, 1),
    (11, "PO007", None, Decimal(1200), 1, FEB, 2),
    (12, "ABCDE", None, Decimal("0.5"), 9, OCT, 3),
]
ORDER_LINES = [
    (100, 10, None, Decimal(700), 4, "PO007-1"),
    (101, 10, None, Decimal(400), 1, "PO008-2"),
    (102, 11, None, Decimal(1200), 3, "PO007-1"),
]
# Invoice 4 has a null order_line_id, and invoice 5 references a missing order line.
INVOICES = [
    (1, "INV_PO007.3", MAR, 2, " Price Query", Decimal(1000), None, 100),
    (2, "INV_PO007.2", FEB, 1, None, Decimal(-50), None, 102),
    (3, "INV_PO007.9", JAN, None, None, None, None, 100),
    (4, "inv 4", MAR, 2, "price query", Decimal(5), None, None),
    (5, None, None, 2, " ", Decimal(0), None, 999),
]

ARVO = {"supplier_name": "Arvo", "supp_contact_number": "4O6 1938,1,2"}
VALID_ORDER_FIELDS = {
    "order_status": "Open",
    "order_date": "1/2/2022",
    "order_total_amount": "1O",
}
STAGING_ROWS = [
    {"order_ref": "PO001", **ARVO, **VALID_ORDER_FIELDS},
    {
        "order_ref": "PO001-1",
        **ARVO,
        "order_status": "Open",
        "order_line_amount": "n/a",
    },
    {
        "order_ref": "PO002",
        "supplier_name": "Birch",
        **VALID_ORDER_FIELDS,
        "order_date": "février",
    },
    {"order_ref": "PO002-1", "supplier_name": "Birch ", "order_line_amount": "4,5"},
    {"order_ref": "PO003-1", "supplier_name": ""},
]
FEED_ROWS = [
    *[{"entry_id": 2, "entered_at": NOON, "received_at": NOON + DAY, **STAGING_ROWS[0]}]
    * 2,
    {
        "entry_id": 1,
        "entered_at": NOON + DAY,
        "received_at": NOON + 3 * DAY,
        **STAGING_ROWS[1],
    },
    {
        "entry_id": 3,
        "entered_at": NOON,
        "received_at": NOON,
        **STAGING_ROWS[2],
        "supplier_name": "",
    },
]
DRAFTS = {
    "draft_suppliers": [
        {
            "row_id": 1,
            "supplier_id": 7,
            "supplier_name": "Arvo",
            "supp_email": "a@arvo.example",
        },
        {
            "row_id": 2,
            "supplier_id": 7,
            "supplier_name": "",
            "supp_email": "a@arvo.example",
        },
    ],
    "draft_orders": [(3, 70, "é" * 11, None, Decimal("1.005"), 8, JAN, 1)],
    "draft_lines": [(4, None, 70, None, Decimal(10**8), 5, "PO001-1")],
}

EXPECTED_RESULTS = {
    "order_full_details": [
        (
            10,
            7,
            "JAN-2022",
            JAN,
            "chairs",
            "1,200.00",
            1200,
            "Open",
            "D'Arvo-Tek",
            "INV_PO007",
        )
        + ("950.00", "To follow up", 1, "INV_PO007.9|INV_PO007.2|INV_PO007.3"),
        (
            11,
            7,
            "FEB-2022",
            FEB,
            None,
            "1,200.00",
            1200,
            "Closed",
            "D'Arvo-Tek",
            "INV_PO007",
        )
        + ("950.00", "OK", 1, "INV_PO007.9|INV_PO007.2|INV_PO007.3"),
        (
            12,
            None,
            "OCT-2022",
            OCT,
            None,
            ".50",
            Decimal("0.5"),
            "Cancelled",
            None,
            None,
        )
        + (None, "Unknown Status", None, None),
    ],
    "supplier_phone_faults": [(1, 2, "123", -20003)],
    "hold_reason_summary": [("price query", 2, 1005, 1, 1), (None, 1, 0, 0, 0)],
    "supplier_action_summary": [
        (1, "d'ARVO-tek", 1, 0, 1, 0, 1200, 10),
        *[(n, "Birch", 0, 0, 0, 0, 0, None) for n in (2, 3)],
    ],
    "ambiguous_lookup_keys": [
        ("supplier_name", "Birch", 2, 2, 3),
        ("order_ref", "PO007", 2, 10, 11),
        ("order_line_ref", "PO007-1", 2, 100, 102),
    ],
    "rejection_root_causes": [
        ("line_value", "PO001-1", 0, 1, 2),
        ("header_value", "PO002", 1, 1, 3),
        ("missing_header", "PO003", 0, 1, 5),
    ],
    "stream_feed_quality": [
        (date(2023, 4, 1), 2, 0, 2, 0, 1),
        (date(2023, 4, 2), 1, 1, 0, 1, 0),
    ],
    "stream_new_suppliers": [
        (1, "Arvo", None, None, "4061938", "1", None, NOON, NOON + DAY)
    ],
    "check_primary_keys": [
        ("draft_suppliers", 1, 7, "duplicate", 2, 2),
        ("draft_lines", 4, None, "null_key", 1, 4),
    ],
    "check_unique": [("a@arvo.example", 2, 1, 1, 2)],
    "check_not_null": [("draft_suppliers", 2, "supplier_name")],
    "check_foreign_keys": [
        ("draft_orders", 3, "supplier_id", 8),
        ("draft_lines", 4, "status_id", 5),
    ],
    "check_lengths": [("draft_orders", 3, "order_ref", 20, 22, 11)],
    "check_amount_precision": [
        ("draft_orders", 3, "rounded", Decimal("1.005"), Decimal("1.01")),
        ("draft_lines", 4, "overflow", 10**8, None),
    ],
    "reference_lengths": [(5, 2), (7, 3)],
    "repaired_phone_fields": [(n, "4O6 1938,1,2", "406 1938,1,2") for n in (1, 2)],
    "dropped_third_phones": [(1, "Arvo", "2"), (2, "Arvo", "2")],
    "padded_supplier_names": [(4, "Birch ", "Birch")],
    "supplier_variants": [
        ("Arvo", None, None, "4061938", "1", None),
        *[(name, *[None] * 5) for name in ("Birch", "Birch ", None)],
    ],
    "typed_order_totals": [(1, "1O", 10), (3, "1O", 10)],
    "decimal_comma_amounts": [(4, "order_line_amount", "4,5", 45, Decimal("4.5"))],
    "date_spellings": [("1/2/2022", FEB, 1), ("février", None, 1)],
    "known_header_suppliers": [(1, "Arvo", None, 0), (3, "Birch", None, 2)],
    "line_headers": [
        (2, "PO001-1", 1, 1),
        (4, "PO002-1", 3, 1),
        (5, "PO003-1", None, 0),
    ],
    "highest_keys": [
        ("suppliers", 3),
        ("purchase_orders", 12),
        ("order_lines", 102),
        ("invoices", 5),
    ],
    "supplier_display_names": [(1, "D'Arvo-Tek"), (2, "Birch"), (3, "Birch")],
    "mailing_labels": [
        (1, "d'ARVO-tek, Ana Roy, 1 Quay St"),
        (2, "Birch"),
        (3, "Birch, 2 Mill Rd"),
    ],
    "unreachable_by_email": [(2, "birch@")],
    "supplier_totals": [(1, 2400), (9, Decimal("0.5"))],
    "suppliers_by_order_count": [(1, 1), (2, 1)],
    "order_register": [
        (*ORDERS[0], "JAN-2022", "Open"),
        (*ORDERS[1], "FEB-2022", "Closed"),
        (*ORDERS[2], "OCT-2022", "Cancelled"),
    ],
    "order_numbers": [(10, "PO007", 7), (11, "PO007", 7), (12, "ABCDE", None)],
    "period_orders": ORDERS[:2],
    "ranked_orders": [(10, 1200, 1), (11, 1200, 1), (12, Decimal("0.5"), 3)],
    "order_contacts": [
        (n, "PO007", "d'ARVO-tek", "Ana Roy", "ana@arvo.example") for n in (10, 11)
    ],
    "orders_with_line_totals": [(10, 1200, 1100), (11, 1200, 1200)],
    "line_prefixes": [(10, "PO007", 1), (10, "PO008", 1), (11, "PO007", 1)],
    "newest_instalments": [
        ("PO007-1", 100, 102),
        ("PO008-2", 101, 101),
        ("PO007-1", 102, 102),
    ],
    "invoices_of_status": [INVOICES[1]],
    "invoices_to_settle": [INVOICES[0], INVOICES[3]],
    "incomplete_invoices": INVOICES[2:4],
    "invoice_kinds": [
        (1, "bill"),
        (2, "credit note"),
        (3, None),
        (4, "bill"),
        (5, "bill"),
    ],
    "booked_amounts": [(1, 1000), (2, -50), (3, 0), (4, 5), (5, 0)],
    "printed_amounts": [
        (1, "1,000.00"),
        (2, "-50.00"),
        (3, None),
        (4, "5.00"),
        (5, ".00"),
    ],
    "invoice_match_keys": [
        *enumerate(["INVPO0073", "INVPO0072", "INVPO0079", "INV4", None], 1)
    ],
    "invoice_payees": [
        *[(n, "PO007-1", "PO007", "d'ARVO-tek") for n in (1, 2, 3)],
        *[(n, None, None, None) for n in (4, 5)],
    ],
    "invoices_on_cancelled_lines": [INVOICES[1]],
    "lines_with_invoices": [
        (100, 700, 1, 1000),
        (100, 700, 3, None),
        (101, 400, None, None),
        (102, 1200, 2, -50),
    ],
    "billed_per_line": [(100, 1000), (102, -50)],
    "references_per_line": [(100, "INV_PO007.9|INV_PO007.3"), (102, "INV_PO007.2")],
    "first_invoice_references": [(10, "INV_PO007.3"), (11, "INV_PO007.2")],
    "invoice_statuses_per_order": [(10, 0, 0, 1, 1), (11, 1, 0, 0, 0)],
    "billed_per_period": [
        ("JAN-2022", 0),
        ("FEB-2022", -50),
        ("MAR-2022", 1005),
        (None, 0),
    ],
    "invoice_completeness": [(1, 1, 1, 1), (2, 3, 2, 3), (None, 1, 1, 0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        suppliers=SUPPLIERS,
        purchase_orders=ORDERS,
        order_lines=ORDER_LINES,
        invoices=INVOICES,
        order_staging=[
            {"src_seq": n, "extract_id": 1, **row}
            for n, row in enumerate(STAGING_ROWS, 1)
        ],
        order_feed=FEED_ROWS,
        **DRAFTS,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    assert bag(QUERIES[name](spark, folder)) == Counter(EXPECTED_RESULTS[name])


def test_staging_profile_reports_column_statistics_per_row_type(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(QUERIES["staging_profile"](spark, folder))
    }
    assert len(profile) == 2 * 17
    assert profile["header", "order_date"] == (2, 0, 2, 0, 1, 8)
    assert profile["line", "supplier_name"] == (3, 1, 2, 1, 0, 6)
    assert profile["line", "order_date"] == (3, 3, 0, 0, 0, None)


def test_supplier_summary_writes_phone_faults_to_target_store(spark, folder, store):
    summary_df = QUERIES["supplier_order_summary"](spark, folder, target=store)
    assert collect_rows(summary_df) == [
        (1, "d'ARVO-tek", "Ana Roy", "406-1938", None, 2, 2400)
    ]
    assert (
        collect_rows(store.read(PHONE_FAULTS_TABLE))
        == EXPECTED_RESULTS["supplier_phone_faults"]
    )
