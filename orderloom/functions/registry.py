"""Registry of the rules exposed as SQL functions."""

from pyspark.sql import SparkSession

from orderloom.functions.amounts import clean_amount, money_text
from orderloom.functions.contacts import (
    display_phone,
    first_phone,
    is_email,
    repair_contact,
    second_phone,
)
from orderloom.functions.dates import clean_date, period_text
from orderloom.functions.references import order_number, row_kind

SQL_RULES = (
    repair_contact,
    first_phone,
    second_phone,
    display_phone,
    clean_amount,
    clean_date,
    is_email,
    row_kind,
    order_number,
    money_text,
    period_text,
)


def register_rules(spark: SparkSession) -> None:
    """Register the cleansing and formatting rules as temporary SQL functions in this session."""
    for rule in SQL_RULES:
        rule.register(spark)
