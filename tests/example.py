"""Fourteen staging rows whose expected migration results and reports were computed by hand.

The suppliers, their contact details and the typos are synthetic test data.
"""

SUPPLIER_COLUMNS = (
    "supplier_name supp_contact_name supp_address supp_contact_number supp_email"
)
SUPPLIERS = {
    "A": (
        "ALPHA-TECH LTD",
        "Ana Roy",
        "1 Quay St",
        "5o2 8o1l, 5794.S5I3",
        "ana@alpha.example",
    ),
    "B": ("beta stores", "Ben Li", "2 Mill Rd", "46S 6OO2", "ben@beta"),
    "C": ("GAMMA CO", None, None, None, None),
}

HEADER_COLUMNS = "order_ref order_date order_status order_total_amount"
HEADERS = {
    1: ("A", "PO001", "03-JAN-2022", "Closed", "1O,OOO"),
    4: ("B", "PO002", "31/08/2022", "Open", "9,S00"),
    8: ("A", "PO003", "1-1-2022", "Cancelled", "8oo"),
    10: ("C", "PO004", "01-SEP-2022", "Open", "2S0,000"),
    11: ("B", "PO005", "10-may-2022", "Closed", "I,2OO"),
    13: ("B", "PO006", "11-MAY-2022", "Draft", "70"),
    14: ("C", "PO7", "12-MAY-2022", "Open", "60"),
}

LINE_COLUMNS = """order_ref order_status order_line_amount
    invoice_reference invoice_date invoice_status invoice_amount"""
LINES = {
    2: (
        "A",
        "PO001-1",
        "Received",
        "6,ooo",
        "INV_PO001.2",
        "15-02-2022",
        "Paid",
        "6,ooo",
    ),
    3: (
        "A",
        "PO001-2",
        "Received",
        "4000",
        "INV_PO001.1",
        "01-MAR-2022",
        "Paid",
        "4000",
    ),
    5: ("B", "PO002-1", "Received", "S000", "INV_PO002.1", None, "Paid", "S000"),
    6: (
        "B",
        "PO002-1",
        "Received",
        "4,400",
        "INV_PO002.2",
        "06-09-2022",
        "Pending",
        "4,S00.S",
    ),
    7: ("B", "PO002-2", "Cancelled", "l00", None, None, None, None),
    9: ("A", "PO003-1", "Cancelled", "800", None, None, None, None),
    12: (
        "B",
        "PO005-1",
        "Received",
        "1200",
        "INV_PO005.1",
        "20-MAY-2022",
        "paid",
        "n/a",
    ),
}


def build_example_rows(
    overrides: dict[int, dict] | None = None, duplicate_seq: int | None = None
) -> list[dict]:
    """Build the rows with `overrides` by `src_seq`, optionally duplicating one as `src_seq` 15."""
    rows = {
        src_seq: {"src_seq": src_seq, "extract_id": 1}
        | dict(zip(SUPPLIER_COLUMNS.split(), SUPPLIERS[supplier], strict=True))
        | dict(zip(columns.split(), values, strict=True))
        | (overrides or {}).get(src_seq, {})
        for columns, table in ((HEADER_COLUMNS, HEADERS), (LINE_COLUMNS, LINES))
        for src_seq, (supplier, *values) in table.items()
    }
    return [
        *rows.values(),
        *([rows[duplicate_seq] | {"src_seq": 15}] if duplicate_seq else []),
    ]
