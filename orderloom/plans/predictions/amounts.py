"""Estimation of order line amounts from their descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Ledger

# Feature hashing avoids collecting or truncating a vocabulary.
NUM_WORD_FEATURES = 2**16

# Log-scale prediction bounds: one cent and the maximum line amount.
_LOG_AMOUNT_RANGE = ("ln(0.01)", "ln(1e8)")


def line_estimates(ledger: Ledger, cutoff: date) -> DataFrame:
    """Return the actual and estimated amount of each line ordered on or after `cutoff`.

    The amount is modelled as quantity times a price with a multiplier per word, such as `premium`
    in `4 x premium cabinets`, and fitted by log-linear regression. If there are no positive
    amounts before `cutoff` to train on, every estimate is 1.
    """
    dated_lines = ledger.lines.join(
        ledger.orders.select("order_id", "order_date"), "order_id"
    )
    scoring_lines = dated_lines.filter(f"order_date >= DATE '{cutoff}'")
    training_lines = dated_lines.filter(
        f"order_date < DATE '{cutoff}' AND order_line_amount > 0"
    )
    training = materialize(
        _extract_description_features(training_lines, "ln(order_line_amount) AS label"),
        "line-examples",
    )
    passthrough_columns = ["order_line_id", "order_line_amount"]
    if training.isEmpty():
        return scoring_lines.selectExpr(*passthrough_columns, "1D AS estimated_amount")

    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="bag", numFeatures=NUM_WORD_FEATURES),
            VectorAssembler(inputCols=["log_quantity", "bag"], outputCol="features"),
            LinearRegression(regParam=1e-3, maxIter=30, tol=1e-4),
        ]
    ).fit(training)
    lower_bound, upper_bound = _LOG_AMOUNT_RANGE
    return model.transform(
        _extract_description_features(scoring_lines, *passthrough_columns)
    ).selectExpr(
        *passthrough_columns,
        f"exp(least(greatest(prediction, {lower_bound}), {upper_bound})) AS estimated_amount",
    )


def _extract_description_features(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Extract each description's log quantity and words, plus a token for quantity presence."""
    quantity = "try_cast(regexp_substr(order_description, '^ *[0-9]+') AS bigint)"
    words = r"regexp_extract_all(lower(coalesce(order_description, '')), r'\p{L}+', 0)"
    return lines.selectExpr(
        *extra_exprs,
        f"ln(greatest({quantity}, 1)) AS log_quantity",
        f"array_append({words}, IF({quantity} IS NULL, '<uncounted>', '<counted>')) AS words",
    )
