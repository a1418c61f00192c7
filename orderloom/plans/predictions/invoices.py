"""Models for the probability that an invoice is pending and the lag to an order's first invoice."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import ORDER_STATUSES, PAID, PENDING
from orderloom.operators.joins import lookup
from orderloom.plans.reports.invoices import (
    aggregate_invoices_per_order,
    join_invoices_to_orders,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Ledger

# Pseudo-counts for smoothing per-supplier statistics towards the global value.
PRIOR_INVOICES = 12
PRIOR_ORDERS = 0.1
# Orders are bucketed by the log of their line count, which gives fewer than 200 buckets.
SIZE_BUCKETS_PER_DOUBLING = 3

_PENDING_FEATURES = [
    "ln(supplier_rate / (1 - supplier_rate))",
    "ln(1 + abs(coalesce(invoice_amount, order_line_amount, 0)))",
    "invoice_amount <> order_line_amount",
    *(f"order_status_id = {code}" for code in ORDER_STATUSES),
    *(f"line_status_id = {code}" for code in ORDER_STATUSES),
]


def pending_scores(ledger: Ledger, cutoff: date) -> DataFrame:
    """Train on paid and pending invoices before `cutoff`, and score the rest for being pending.

    The logistic regression uses the supplier's pending rate, the amount, whether it differs from
    the line amount, and the order and line statuses. If either class is missing from the training
    data, every score is 0.5.
    """
    is_training = f"invoice_date < DATE '{cutoff}' AND status_id IN ({PAID}, {PENDING})"
    # Drop the status of the invoices to be scored up front to prevent target leakage.
    examples = join_invoices_to_orders(ledger).selectExpr(
        "invoice_id",
        "supplier_id",
        "invoice_amount",
        "order_line_amount",
        "order_status_id",
        "line_status_id",
        f"IF({is_training}, CAST(status_id = {PENDING} AS double), NULL) AS label",
    )
    examples = materialize(examples, "pending-examples")
    global_rate = examples.agg(F.avg("label")).first()[0]
    if global_rate in (None, 0, 1):
        return examples.filter("label IS NULL").selectExpr(
            "invoice_id", "0.5D AS pending_score"
        )

    encoded = _with_supplier_rate(examples, global_rate)
    features = [
        F.expr(f"coalesce(CAST({feature} AS double), 0)")
        for feature in _PENDING_FEATURES
    ]
    training = encoded.filter("label IS NOT NULL").select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
    weighted_features = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    probability = 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
    return encoded.filter("label IS NULL").select(
        "invoice_id", probability.alias("pending_score")
    )


def _with_supplier_rate(examples: DataFrame, global_rate: float) -> DataFrame:
    """Add the supplier's smoothed pending rate using leave-one-out target encoding."""
    supplier_counts = examples.groupBy("supplier_id").agg(
        F.expr("sum(label) AS pending"), F.expr("count(label) AS labelled")
    )
    pending_count = "coalesce(pending - coalesce(label, 0), 0)"
    labelled_count = "coalesce(labelled - IF(label IS NULL, 0, 1), 0)"
    rate = f"({pending_count} + {PRIOR_INVOICES * global_rate}D) / ({labelled_count} + {PRIOR_INVOICES})"
    return lookup(examples, supplier_counts, ["supplier_id"]).withColumn(
        "supplier_rate", F.expr(rate)
    )


def lag_predictions(ledger: Ledger, cutoff: date) -> DataFrame:
    """Return the actual and predicted days to the first invoice for orders on or after `cutoff`.

    The prediction is the supplier's median lag, scaled by order size because orders with more lines
    are invoiced sooner. Medians minimize absolute error and are robust to misdated invoices. Unseen
    suppliers use the global median, and unseen size buckets use the next smaller bucket's factor.
    """
    first_invoices = aggregate_invoices_per_order(
        ledger, first_invoice=("min", "invoice_date")
    )
    size_buckets = ledger.lines.groupBy("order_id").agg(
        F.expr(f"floor({SIZE_BUCKETS_PER_DOUBLING} * log2(count(*))) AS size")
    )
    joined = ledger.orders.join(first_invoices, "order_id", "left")
    orders = materialize(
        joined.join(size_buckets, "order_id", "left").selectExpr(
            "order_id",
            "supplier_id",
            "size",
            f"order_date < DATE '{cutoff}' AS is_earlier",
            "datediff(first_invoice, order_date) AS actual_days",
        ),
        "order-lags",
    )
    training = orders.filter("is_earlier AND actual_days IS NOT NULL")
    # An exact median keeps one counter per distinct number of days, so its state is small.
    global_median = training.agg(F.median("actual_days")).first()[0] or 0.0
    supplier_weight = f"count(*) / (count(*) + {PRIOR_ORDERS}D)"
    smoothed_median = f"{global_median}D + {supplier_weight} * (median(actual_days) - {global_median}D)"
    supplier_lags = training.groupBy("supplier_id").agg(
        F.expr(f"{smoothed_median} AS usual_days")
    )
    size_factors = (
        lookup(training, supplier_lags, ["supplier_id"])
        .filter("usual_days >= 1")
        .groupBy("size")
        .agg(F.expr("median(round(actual_days / usual_days, 2)) AS factor"))
    )
    scoring_orders = lookup(
        orders.filter("NOT is_earlier"), supplier_lags, ["supplier_id"]
    )
    factor = F.when(F.col("size").isNull(), 1.0)
    for bucket, bucket_factor in sorted(size_factors.collect(), reverse=True):
        factor = factor.when(F.col("size") >= bucket, bucket_factor)
    predicted_days = F.coalesce("usual_days", F.lit(global_median)) * factor.otherwise(
        1.0
    )
    return scoring_orders.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )
