"""Cleanse and validate supplier phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.amounts import LOOK_ALIKE_DIGITS, LOOK_ALIKE_LETTERS
from orderloom.functions.rule import rule
from orderloom.model import SUPPLIER_VALUE_COLUMNS

# Phone fields longer than this are replaced with the INVALID_CONTACT sentinel.
MAX_CONTACT_BYTES = 50
INVALID_CONTACT = "INVALID CONTACT"

# Accepted email address syntax.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


@rule()
def repair_contact(text: str) -> str:
    """Replace look-alike letters with digits in a raw phone field."""
    return f"""CASE
        WHEN octet_length({text}) > {MAX_CONTACT_BYTES} THEN '{INVALID_CONTACT}'
        WHEN {text} <> '' THEN translate({text}, '{LOOK_ALIKE_LETTERS}', '{LOOK_ALIKE_DIGITS}')
    END"""


def nth_phone(text: str, position: int) -> str:
    """Build SQL for the nth non-empty comma-separated value, repaired, without spaces or dots."""
    pattern = "^,*" + "[^,]+,+" * (position - 1) + "([^,]+)"
    phone = f"regexp_extract({repair_contact.sql(text)}, '{pattern}', 1)"
    return f"nullif(replace(replace({phone}, ' '), '.'), '')"


@rule()
def first_phone(text: str) -> str:
    """Extract the first number from a raw phone field."""
    return nth_phone(text, 1)


@rule()
def second_phone(text: str) -> str:
    """Extract the second number from a raw phone field."""
    return nth_phone(text, 2)


@rule()
def display_phone(phone: str) -> str:
    """Insert a hyphen before the last four characters; null unless the length is 7 or 8."""
    return f"""CASE WHEN length({phone}) IN (7, 8)
        THEN concat(substr({phone}, 1, length({phone}) - 4), '-', substr({phone}, -4))
    END"""


@rule(returns="boolean")
def is_phone(phone: str) -> str:
    """Check whether a cleansed phone number consists of exactly 7 or 8 digits."""
    return rf"({phone} RLIKE r'^[0-9]{{7,8}}\z')"


@rule(returns="boolean")
def is_email(text: str) -> str:
    """Check whether the full, untrimmed text is an email address; null for null or empty text."""
    return rf"(nullif({text}, '') RLIKE r'^{EMAIL_PATTERN}\z')"


def supplier_columns() -> list[Column]:
    """Return the six ledger supplier columns, derived from a staging row or feed entry."""
    phone_rules = {"supp_contact_1": first_phone, "supp_contact_2": second_phone}
    return [
        (
            phone_rules[name]("supp_contact_number").alias(name)
            if name in phone_rules
            else F.col(name)
        )
        for name in SUPPLIER_VALUE_COLUMNS
    ]
