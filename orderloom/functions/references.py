"""Derive the row type, header reference and order number from an order reference."""

from orderloom.functions.rule import rule
from orderloom.model import HEADER_REF_LENGTH

HEADER = "header"
LINE = "line"
UNROUTED = "unrouted"


@rule(returns="boolean")
def is_header(reference: str) -> str:
    """Check whether the untrimmed reference identifies an order header, e.g. `K7Q2M`."""
    return f"(length({reference}) = {HEADER_REF_LENGTH})"


@rule(returns="boolean")
def is_line(reference: str) -> str:
    """Check whether the untrimmed reference identifies an order line, e.g. `K7Q2M-3`."""
    return f"(length({reference}) > {HEADER_REF_LENGTH})"


@rule()
def row_kind(reference: str) -> str:
    """Classify a reference as `header`, `line`, or `unrouted` (too short or null)."""
    return f"""CASE
        WHEN {is_header.sql(reference)} THEN '{HEADER}'
        WHEN {is_line.sql(reference)} THEN '{LINE}'
        ELSE '{UNROUTED}'
    END"""


@rule()
def header_ref(reference: str) -> str:
    """Extract the header reference from a header or line reference; null for unrouted rows."""
    return f"""CASE WHEN length({reference}) >= {HEADER_REF_LENGTH}
        THEN substr({reference}, 1, {HEADER_REF_LENGTH})
    END"""


@rule(returns="bigint")
def order_number(reference: str) -> str:
    """Parse the first digit sequence as a bigint (`PO007` is 7); null if absent or on overflow."""
    return f"try_cast(regexp_substr({reference}, '[0-9]+') AS bigint)"
