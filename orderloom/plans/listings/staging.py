"""Data quality checks on the manually entered staging rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import clean_amount
from orderloom.functions.contacts import nth_phone, repair_contact, supplier_columns
from orderloom.functions.dates import clean_date
from orderloom.functions.references import header_ref, is_header, is_line
from orderloom.model import RAW_AMOUNT_COLUMNS, RAW_DATE_COLUMNS
from orderloom.operators.joins import lookup_unique_match
from orderloom.plans.intake.cleansing import unpivot_filled_values
from orderloom.sources.tables import read_ledger, read_staging


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staging as every job does: with its declared schema and empty strings as null."""
    return read_staging(spark, data_dir)


def reference_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by reference length, which classifies them as headers or lines."""
    by_length = read_staging(spark, data_dir).groupBy(
        F.length("order_ref").alias("characters")
    )
    return by_length.agg(F.expr("count(*) AS row_count"))


def repaired_phone_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and repaired values of phone fields where look-alike letters are replaced."""
    return (
        read_staging(spark, data_dir)
        .select("src_seq", "supp_contact_number")
        .withColumn("repaired", repair_contact("supp_contact_number"))
        .filter("repaired <> supp_contact_number")
    )


def dropped_third_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third phone numbers, which are dropped because the ledger has no column for them."""
    third_phone_expr = f"{nth_phone('supp_contact_number', 3)} AS third_phone"
    phones = read_staging(spark, data_dir).selectExpr(
        "src_seq", "supplier_name", third_phone_expr
    )
    return phones.filter("third_phone IS NOT NULL")


def padded_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return space-padded names, which load as separate suppliers, with their trimmed values."""
    names = read_staging(spark, data_dir).select("src_seq", "supplier_name")
    return names.withColumn("trimmed", F.trim("supplier_name")).filter(
        "trimmed <> supplier_name"
    )


def supplier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct supplier records in staging after cleansing phone numbers."""
    return read_staging(spark, data_dir).select(supplier_columns()).distinct()


def typed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed total of each order header."""
    headers = read_staging(spark, data_dir).filter(is_header("order_ref"))
    return headers.select(
        "src_seq",
        "order_total_amount",
        clean_amount("order_total_amount").alias("amount"),
    )


def decimal_comma_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts like `4,5` that load 10x or 100x too high, with the likely intended value."""
    return (
        unpivot_filled_values(read_staging(spark, data_dir), RAW_AMOUNT_COLUMNS)
        .filter(r"typed RLIKE r'^[0-9]+,[0-9]{1,2}\z'")
        .withColumn("loads_as", clean_amount("typed"))
        .withColumn("probably", clean_amount("replace(typed, ',', '.')"))
    )


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed date and occurrence count."""
    return (
        read_staging(spark, data_dir)
        .unpivot([], RAW_DATE_COLUMNS, "column_name", "typed")
        .filter("typed IS NOT NULL")
        .groupBy("typed")
        .agg(clean_date("typed").alias("parsed_date"), F.expr("count(*) AS row_count"))
    )


def known_header_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each header's ledger supplier by name, returning the unique match and match count."""
    headers = read_staging(spark, data_dir).filter(is_header("order_ref"))
    suppliers = read_ledger(spark, data_dir).suppliers
    joined = lookup_unique_match(headers, suppliers, ["supplier_name"], "supplier_id")
    return joined.select("src_seq", "supplier_name", "supplier_id", "matches")


def line_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's header by prefix, returning the unique match and match count."""
    staging = read_staging(spark, data_dir).withColumn(
        "header_ref", header_ref("order_ref")
    )
    headers = staging.filter(is_header("order_ref")).withColumnRenamed(
        "src_seq", "header_seq"
    )
    lines = staging.filter(is_line("order_ref"))
    joined = lookup_unique_match(lines, headers, ["header_ref"], "header_seq")
    return joined.select("src_seq", "order_ref", "header_seq", "matches")
