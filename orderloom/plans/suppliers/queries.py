"""Supplier entity resolution jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.migration import runner
from orderloom.plans.migration.accounts import summarize_load
from orderloom.plans.suppliers import golden, history, identity
from orderloom.sources.store import Store
from orderloom.sources.tables import read_ledger, read_staging, read_table


def _golden(spark: SparkSession, data_dir: str) -> golden.GoldenSuppliers:
    return golden.build_golden_suppliers(
        read_staging(spark, data_dir),
        read_table(spark, data_dir, "order_feed"),
        read_ledger(spark, data_dir).suppliers,
    )


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staging supplier names that are transitively linked by shared emails and phones."""
    return identity.build_identity_clusters(read_staging(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of supplier names in staging and the ledger that likely differ by a typo."""
    ledger_suppliers = read_ledger(spark, data_dir).suppliers
    return identity.find_similar_names(read_staging(spark, data_dir), ledger_suppliers)


def supplier_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per supplier across staging, the feed and the ledger."""
    return _golden(spark, data_dir).records


def supplier_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw supplier name to the name of its golden record."""
    return _golden(spark, data_dir).aliases


def ledger_supplier_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ledger supplier to its golden record, flagging records with conflicting sources."""
    return _golden(spark, data_dir).of_ledger(read_ledger(spark, data_dir).suppliers)


def migrate_with_golden_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staging using golden supplier records and return the load summary."""
    target = Store.scratch(spark, "golden-migration")
    runner.migrate(
        _golden(spark, data_dir).rewrite(read_staging(spark, data_dir)), target
    )
    return summarize_load(target.snapshot())


def supplier_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 history of supplier contact details and return the stored table."""
    target = Store.scratch(spark, "supplier-history")
    feed = read_table(spark, data_dir, "order_feed")
    target.publish({history.HISTORY_TABLE: history.build_detail_history(feed)})
    return target.read(history.HISTORY_TABLE)
