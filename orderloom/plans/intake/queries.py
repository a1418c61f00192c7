"""Run the intake jobs on the raw, manually entered tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.registry import register_rules
from orderloom.model import RAW_COLUMNS
from orderloom.plans.intake import cleansing, deliveries, profiling, repairs, routing
from orderloom.sources.store import Store
from orderloom.sources.tables import read_staging, read_table


def route_header_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging rows as headers, lines or unrouted rows, and return each row's routing."""
    target = Store.scratch(spark, "routing")
    routing.route(read_staging(spark, data_dir), target)
    return routing.with_header_counts(target.snapshot()).select(
        "src_seq", "order_ref", "row_kind", "header_ref", "header_count"
    )


def staging_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into the staging and malformed tables, and return their union."""
    target = Store.scratch(spark, "deliveries")
    deliveries.ingest_lines(read_table(spark, data_dir, "staging_csv"), target)
    snapshot = target.snapshot()
    lineage_cols = deliveries.LINEAGE_COLUMNS
    staged = snapshot.read(deliveries.STAGING)
    malformed = snapshot.read(deliveries.MALFORMED)
    return staged.selectExpr(
        *lineage_cols, "true AS well_formed", *RAW_COLUMNS
    ).unionByName(
        malformed.selectExpr(*lineage_cols, "false AS well_formed"),
        allowMissingColumns=True,
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts as decimals, distinguishing unparseable values from overflows."""
    return cleansing.cleanse_amounts(read_staging(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates and flag the invalid ones."""
    return cleansing.cleanse_dates(read_staging(spark, data_dir))


def split_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each raw phone field and split it into two normalized numbers."""
    return cleansing.cleanse_phones(read_staging(spark, data_dir))


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the syntax of each supplier email address in staging."""
    return cleansing.audit_emails(read_staging(spark, data_dir))


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the order feed using the rules registered as SQL functions."""
    register_rules(spark)
    return spark.sql(
        """
        SELECT DISTINCT entry_id,
               repair_contact(supp_contact_number) AS repaired_contact,
               display_phone(first_phone(supp_contact_number)) AS display_contact,
               clean_amount(invoice_amount) AS invoice_amount,
               clean_date(invoice_date) AS invoice_date,
               is_email(supp_email) AS email_is_valid
        FROM {feed}
        """,
        feed=read_table(spark, data_dir, "order_feed"),
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column for nulls, padding, byte length and distinct values."""
    return profiling.profile_columns(read_staging(spark, data_dir))


def migration_silent_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and values that the migration drops without raising an error."""
    return profiling.find_silent_losses(read_staging(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which suppliers and blanket orders are hot keys in the staging table."""
    return profiling.find_hot_keys(read_staging(spark, data_dir))


def suggest_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for dates, amounts, statuses and references that fail to load."""
    return repairs.suggest_repairs(read_staging(spark, data_dir))


def repaired_staging(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.95
) -> DataFrame:
    """Prepare staging for migration by applying high-confidence repairs that need no review."""
    staging = read_staging(spark, data_dir)
    is_auto_approved = f"confidence >= {min_confidence} AND NOT needs_review"
    return repairs.apply_repairs(
        staging, repairs.suggest_repairs(staging).filter(is_auto_approved)
    )
