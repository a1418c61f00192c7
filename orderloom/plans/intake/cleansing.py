"""Apply the cleansing rules to whole tables and report the result for each value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import clean_amount, is_number
from orderloom.functions.contacts import (
    first_phone,
    is_email,
    repair_contact,
    second_phone,
)
from orderloom.functions.dates import clean_date
from orderloom.functions.text import is_filled
from orderloom.model import RAW_AMOUNT_COLUMNS, RAW_DATE_COLUMNS


def unpivot_filled_values(staging: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot `columns` to `(src_seq, column_name, typed)`, dropping null and blank values."""
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, typed)"
    return staging.selectExpr("src_seq", stack_expr).filter(is_filled("typed"))


def cleanse_amounts(staging: DataFrame) -> DataFrame:
    """Parse each non-blank amount as a decimal, with outcome `ok`, `overflow` or `unparseable`."""
    parsed = unpivot_filled_values(staging, RAW_AMOUNT_COLUMNS).withColumn(
        "amount", clean_amount("typed")
    )
    outcome = f"""CASE WHEN amount IS NOT NULL THEN 'ok'
        WHEN {is_number.sql("typed")} THEN 'overflow'
        ELSE 'unparseable' END"""
    return parsed.withColumn("outcome", F.expr(outcome)).drop("typed")


def cleanse_dates(staging: DataFrame) -> DataFrame:
    """Parse each non-blank date and flag whether it is valid."""
    parsed = unpivot_filled_values(staging, RAW_DATE_COLUMNS).withColumn(
        "parsed_date", clean_date("typed")
    )
    return parsed.selectExpr("*", "parsed_date IS NOT NULL AS is_valid").drop("typed")


def cleanse_phones(staging: DataFrame) -> DataFrame:
    """Repair each row's phone field and split it into the two numbers stored in the ledger."""
    return staging.select(
        "src_seq",
        repair_contact("supp_contact_number").alias("repaired"),
        first_phone("supp_contact_number").alias("supp_contact_1"),
        second_phone("supp_contact_number").alias("supp_contact_2"),
    )


def audit_emails(staging: DataFrame) -> DataFrame:
    """Validate each distinct email address. Invalid addresses never block a load."""
    return (
        staging.filter("supp_email IS NOT NULL")
        .groupBy("supp_email")
        .agg(
            is_email("supp_email").alias("is_valid"),
            F.expr("count(*) AS row_count"),
            F.expr("min(src_seq) AS first_src_seq"),
        )
    )
