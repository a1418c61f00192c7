"""Declarative definitions of the ledger's tables and constraints.

Reader schemas and validation checks are derived from these definitions, so widening a
column or making it required is a one-line change.

    suppliers 1--* purchase_orders 1--* order_lines 1--* invoices
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# Status names by code. Orders and order lines share the same statuses.
ORDER_STATUSES = {1: "Open", 2: "Closed", 3: "Cancelled", 4: "Received"}
INVOICE_STATUSES = {1: "Paid", 2: "Pending"}
PAID, PENDING = 1, 2
STATUS_LOOKUPS = {"order_status": ORDER_STATUSES, "invoice_status": INVOICE_STATUSES}

# References of this length identify order headers; longer ones identify order lines.
HEADER_REF_LENGTH = 5

# Error codes for an overall migration failure and for a phone number that cannot be formatted.
MIGRATION_ERROR_CODE = -20005
PHONE_ERROR_CODE = -20003


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date


REPORTING_PERIOD = Period(date(2022, 1, 1), date(2022, 8, 31))


@dataclass(frozen=True)
class Field:
    """A column with its constraints. `width` is measured in UTF-8 bytes."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    unique: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """An entity table. Its first field is the primary key.

    `error_code` is assigned to rows that fail to load. The foreign key to `parent` has the same
    name as the parent's primary key, and `status_id` references `statuses`.
    """

    name: str
    draft_name: str
    error_code: int
    fields: tuple[Field, ...]
    parent: Table | None = None
    statuses: Mapping[int, str] | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def versions_name(self) -> str:
        """The name of the table tracking each row's last applied change, to skip stale changes."""
        return f"{self.name}_versions"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def amount(self) -> str | None:
        """The name of the table's money column, if it has one."""
        return next((field.name for field in self.fields if field.type == MONEY), None)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


SUPPLIERS = Table(
    name="suppliers",
    draft_name="draft_suppliers",
    error_code=-20001,
    fields=(
        Field("supplier_id", "bigint"),
        Field("supplier_name", width=150, required=True),
        Field("supp_contact_name", width=50),
        Field("supp_address", width=200),
        Field("supp_contact_1", width=15),
        Field("supp_contact_2", width=15),
        Field("supp_email", width=100, unique=True),
    ),
)

ORDERS = Table(
    name="purchase_orders",
    draft_name="draft_orders",
    error_code=-20002,
    fields=(
        Field("order_id", "bigint"),
        Field("order_ref", width=20, required=True),
        Field("order_description", width=1000),
        Field("order_total_amount", MONEY, required=True),
        Field("supplier_id", "bigint", required=True),
        Field("order_date", "date", required=True),
        Field("status_id", "bigint", required=True),
    ),
    parent=SUPPLIERS,
    statuses=ORDER_STATUSES,
)

LINES = Table(
    name="order_lines",
    draft_name="draft_lines",
    error_code=-20003,
    fields=(
        Field("order_line_id", "bigint"),
        Field("order_id", "bigint", required=True),
        Field("order_description", width=1000),
        Field("order_line_amount", MONEY, required=True),
        Field("status_id", "bigint", required=True),
        Field("order_line_ref", width=50, required=True),
    ),
    parent=ORDERS,
    statuses=ORDER_STATUSES,
)

INVOICES = Table(
    name="invoices",
    draft_name="draft_invoices",
    error_code=-20004,
    fields=(
        Field("invoice_id", "bigint"),
        Field("invoice_reference", width=30),
        Field("invoice_date", "date"),
        Field("status_id", "bigint"),
        Field("invoice_hold_reason", width=2000),
        Field("invoice_amount", MONEY),
        Field("invoice_description", width=1000),
        Field("order_line_id", "bigint"),
    ),
    parent=LINES,
    statuses=INVOICE_STATUSES,
)

# Dependency order: parent tables come before their children.
LEDGER_TABLES = (SUPPLIERS, ORDERS, LINES, INVOICES)

# The six non-key supplier columns, and the five of them that can change over time.
SUPPLIER_VALUE_COLUMNS = SUPPLIERS.columns[1:]
SUPPLIER_DETAIL_COLUMNS = SUPPLIERS.columns[2:]

# Ordering columns for feed entries and invoice changes. Arrival order is ignored.
ENTRY_ORDER = ["entered_at", "entry_id"]
CHANGE_ORDER = ["changed_at", "change_id"]
IS_DELETE = "op = 'D'"

# The manually entered columns of staging rows and feed entries, in file order.
RAW_COLUMNS = [
    "order_ref",
    "order_date",
    "order_description",
    "order_status",
    "order_total_amount",
    "order_line_amount",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
]
RAW_AMOUNT_COLUMNS = ["order_total_amount", "order_line_amount", "invoice_amount"]
RAW_DATE_COLUMNS = ["order_date", "invoice_date"]
RAW_INVOICE_COLUMNS = [name for name in RAW_COLUMNS if name.startswith("invoice_")]
