"""Supplier segmentation based on order and invoice activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import PENDING
from orderloom.plans.reports.invoices import aggregate_invoices_per_order
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Ledger

FEATURES = ["log_orders", "log_size", "pending_share"]


def supplier_features(ledger: Ledger) -> DataFrame:
    """Compute order count, order size and pending invoice features per supplier with orders."""
    invoice_counts = aggregate_invoices_per_order(
        ledger,
        invoices=("sum", "1"),
        pending=("sum", f"IF(status_id = {PENDING}, 1, 0)"),
    )
    return (
        ledger.orders.join(invoice_counts, "order_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.expr("ln(count(*)) AS log_orders"),
            F.expr(
                "log1p(CAST(sum(abs(order_total_amount)) AS double) / count(*)) AS log_size"
            ),
            F.expr("coalesce(sum(pending) / sum(invoices), 0) AS pending_share"),
        )
    )


def supplier_segments(
    ledger: Ledger, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each supplier's features and its k-means `segment`, fitted on standardized features.

    Segments are numbered from 0 by ascending order frequency, so labels keep their meaning
    across runs.
    """
    suppliers = materialize(supplier_features(ledger), "supplier-features")
    if suppliers.isEmpty():
        return suppliers.withColumn("segment", F.lit(0))
    features = suppliers.withColumn("raw", array_to_vector(F.array(*FEATURES)))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        features
    )
    features = scaler.transform(features)
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *suppliers.columns, labels[F.col("prediction")].alias("segment")
    )
