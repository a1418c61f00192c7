"""Parse manually entered amounts into exact decimals and format amounts for reports."""

from orderloom.functions.rule import rule
from orderloom.model import MONEY

# Letters commonly mistyped for digits, and the corresponding digits.
LOOK_ALIKE_LETTERS = "sSlIoO"
LOOK_ALIKE_DIGITS = "551100"

_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_EXPONENT = "[eE][+-]?[0-9]+"

# The report format allows nine integer digits; values that overflow print as # characters.
MONEY_MASK = "#,###.00"
MONEY_MASK_LIMIT = 1_000_000_000
MONEY_MASK_OVERFLOW = "#" * 15


def _normalize_amount_text(text: str) -> str:
    """Replace look-alike letters with digits, then remove commas and trim spaces."""
    return f"trim(translate({text}, '{LOOK_ALIKE_LETTERS},', '{LOOK_ALIKE_DIGITS}'))"


@rule(returns="boolean")
def is_number(text: str) -> str:
    """Check whether the normalized text is numeric, regardless of magnitude."""
    return rf"({_normalize_amount_text(text)} RLIKE r'^{_DECIMAL}({_EXPONENT})?\z')"


@rule(returns=MONEY)
def clean_amount(text: str) -> str:
    """Parse a raw amount as a decimal, rounding half away from zero: `2,SO0` becomes 2500.00.

    Returns null for non-numeric text or on overflow; use `is_number` to distinguish the two.
    Scientific notation is range-checked as a double first, as exactly rounding `1e-999999999`
    would hang.
    """
    normalized = _normalize_amount_text(text)
    as_decimal = f"try_cast({normalized} AS {MONEY})"
    magnitude = f"abs(try_cast({normalized} AS double))"
    return rf"""CASE
        WHEN {text} RLIKE r'^{_DECIMAL}\z' THEN try_cast(string({text}) AS {MONEY})
        WHEN {normalized} RLIKE r'^{_DECIMAL}\z' THEN {as_decimal}
        WHEN {normalized} RLIKE r'^{_DECIMAL}{_EXPONENT}\z' THEN
            CASE WHEN {magnitude} < 1e-3 THEN CAST(0 AS {MONEY}) WHEN {magnitude} < 1e9 THEN {as_decimal} END
    END"""


def is_overflow(text: str, amount: str) -> str:
    """Build a SQL predicate for numeric `text` whose cleansed value, `amount`, is null."""
    return f"({amount} IS NULL AND coalesce({is_number.sql(text)}, false))"


@rule(takes="decimal(38,2)")
def money_text(amount: str) -> str:
    """Format an amount with thousands separators and no leading zero: `1,234.50`, `.00`, `-.50`."""
    return f"""CASE
        WHEN abs({amount}) >= {MONEY_MASK_LIMIT} THEN '{MONEY_MASK_OVERFLOW}'
        ELSE format_number({amount}, '{MONEY_MASK}')
    END"""
