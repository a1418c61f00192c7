"""Test that the models beat simple baselines on holdout data, without data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.plans.predictions.amounts import line_estimates
from orderloom.plans.predictions.forecast import backtest_forecast, forecast_spend
from orderloom.plans.predictions.invoices import lag_predictions, pending_scores
from orderloom.plans.predictions.queries import INVOICE_CUTOFF, ORDER_CUTOFF
from orderloom.plans.predictions.segments import FEATURES, supplier_segments
from orderloom.sources.tables import read_ledger
from tests.planted import generate_tables_with_signal
from tests.support import (
    run_duckdb_query,
    create_dataframe,
    create_ledger,
    collect_rows,
    write_tables,
)

MIN_DATE = date(1, 1, 1)
TRAINING_LINES_SQL = f"""order_lines JOIN purchase_orders USING (order_id)
    WHERE order_date < '{ORDER_CUTOFF}'"""


@pytest.fixture(scope="module", params=["sample", "planted"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("planted"), **generate_tables_with_signal()
    )


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, data_dir)


def query_scalar(data_dir: str, sql: str) -> float:
    return float(collect_rows(run_duckdb_query(data_dir, sql))[0][0])


def test_pending_scores_separate_pending_from_paid_without_label_leakage(ledger):
    scores = dict(pending_scores(ledger, INVOICE_CUTOFF).collect())
    is_training = F.expr(
        f"(invoice_date < '{INVOICE_CUTOFF}' AND status_id IN (1, 2)) IS TRUE"
    )
    statuses = dict(
        ledger.invoices.where(~is_training).select("invoice_id", "status_id").collect()
    )
    assert scores.keys() == statuses.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    paid, pending = (
        [scores[key] for key in scores if statuses[key] == code] for code in (1, 2)
    )
    assert np.greater.outer(pending, paid).mean() > 0.72

    masked_df = ledger.invoices.withColumn(
        "status_id", F.when(is_training, F.col("status_id"))
    )
    rescored_df = pending_scores(ledger.replacing(invoices=masked_df), INVOICE_CUTOFF)
    assert dict(rescored_df.collect()) == pytest.approx(scores)


def test_lag_predictions_beat_median_baseline_without_label_leakage(ledger, data_dir):
    predicted = (
        lag_predictions(ledger, ORDER_CUTOFF)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    median = query_scalar(
        data_dir,
        f"""SELECT median(lag) FROM (
            SELECT min(invoice_date - order_date) AS lag
            FROM invoices JOIN (SELECT * FROM {TRAINING_LINES_SQL}) USING (order_line_id)
            GROUP BY order_id)""",
    )
    mae = (predicted.actual_days - predicted.predicted_days).abs().mean()
    assert mae < 0.5 * (predicted.actual_days - median).abs().mean()

    holdout_orders_df = ledger.orders.where(F.col("order_date") >= ORDER_CUTOFF)
    holdout_lines_df = ledger.lines.join(holdout_orders_df, "order_id")
    training_invoices_df = ledger.invoices.join(
        holdout_lines_df, "order_line_id", "anti"
    )
    rescored_df = lag_predictions(
        ledger.replacing(invoices=training_invoices_df), ORDER_CUTOFF
    )
    expected = [
        (order_id, None, days) for order_id, days in predicted.predicted_days.items()
    ]
    assert sorted(collect_rows(rescored_df)) == expected


def test_line_estimates_beat_median_baseline_and_depend_only_on_description(
    ledger, data_dir
):
    estimates_df = line_estimates(ledger, ORDER_CUTOFF).join(
        ledger.lines.select("order_line_id", "order_description"), "order_line_id"
    )
    lines = estimates_df.toPandas()
    assert (
        lines.groupby("order_description", dropna=False).estimated_amount.nunique() == 1
    ).all()
    median = query_scalar(
        data_dir, f"SELECT median(order_line_amount) FROM {TRAINING_LINES_SQL}"
    )
    positive_lines = lines[lines.order_line_amount > 0]
    log_actual = np.log(positive_lines.order_line_amount.astype(float))
    log_mae = (log_actual - np.log(positive_lines.estimated_amount)).abs().mean()
    assert log_mae < 0.3 * (log_actual - np.log(median)).abs().mean()


def test_models_return_default_prediction_without_training_data(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    for model, default in (
        (pending_scores, 0.5),
        (lag_predictions, 0),
        (line_estimates, 1),
    ):
        assert {row[-1] for row in collect_rows(model(ledger, MIN_DATE))} == {default}


@pytest.mark.parametrize("model", [pending_scores, lag_predictions, line_estimates])
def test_predictions_are_finite_with_minimal_training_data_and_missing_features(
    spark, model
):
    train_date = date(2022, 1, 1)
    holdout_date = date(2023, 1, 1)
    ledger = create_ledger(
        spark,
        purchase_orders=[
            (n, "PO001", None, Decimal(1), n, day, 1)
            for n, day in enumerate([train_date, holdout_date])
        ],
        order_lines=[
            (0, 0, None, Decimal(1), 1, "PO001-1"),
            (1, 1, "9" * 30 + " x unheard-of goods", Decimal(-1), 1, "PO001-1"),
        ],
        invoices=[
            {
                "invoice_id": 1,
                "invoice_date": train_date,
                "status_id": 1,
                "order_line_id": 0,
            },
            {
                "invoice_id": 2,
                "invoice_date": train_date,
                "status_id": 2,
                "order_line_id": 0,
            },
            {"invoice_id": 3},
        ],
    )
    (prediction,) = collect_rows(model(ledger, ORDER_CUTOFF))
    assert np.isfinite(prediction[-1])


SUPPLIER_FEATURES_SQL = """
SELECT supplier_id, ln(count(*)) AS log_orders,
       ln(1 + avg(abs(order_total_amount)::DOUBLE)) AS log_size,
       coalesce(sum(pending) / sum(invoices), 0) AS pending_share
FROM purchase_orders LEFT JOIN (
    SELECT order_id, count(*) AS invoices, count(*) FILTER (WHERE i.status_id = 2) AS pending
    FROM invoices i JOIN order_lines USING (order_line_id) GROUP BY order_id) USING (order_id)
GROUP BY supplier_id ORDER BY supplier_id
"""


def test_segments_have_low_variance_and_are_numbered_by_order_frequency(
    ledger, data_dir
):
    suppliers = supplier_segments(ledger).orderBy("supplier_id").toPandas()
    expected = run_duckdb_query(data_dir, SUPPLIER_FEATURES_SQL).to_pandas()
    np.testing.assert_allclose(suppliers[expected.columns], expected)

    scaled = (suppliers[FEATURES] - suppliers[FEATURES].mean()) / suppliers[
        FEATURES
    ].std()
    residuals = scaled - scaled.groupby(suppliers.segment).transform("mean")
    assert (residuals**2).sum().sum() < 0.45 * (scaled**2).sum().sum()
    frequency = suppliers.groupby("segment").log_orders.mean()
    assert (
        list(frequency.index) == [0, 1, 2, 3, 4] and frequency.is_monotonic_increasing
    )


def test_segment_count_is_capped_at_distinct_feature_vectors(spark):
    orders = [
        (n, "PO001", None, Decimal(n % 2), n, date(2022, 1, 1), 1) for n in range(6)
    ]
    segments_df = supplier_segments(create_ledger(spark, purchase_orders=orders))
    assert dict(segments_df.select("supplier_id", "segment").collect()) == {
        n: n % 2 for n in range(6)
    }


def test_steady_supplier_forecast_is_robust_to_single_amount_outlier(spark):
    days = [date(2022, month, day) for month in range(1, 13) for day in range(1, 21)]
    orders = [
        (n, "PO001", None, Decimal(100 if n else 10**7), 1, day, 1)
        for n, day in enumerate(days)
    ]
    forecast = collect_rows(
        forecast_spend(create_dataframe(spark, "purchase_orders", orders))
    )
    assert [row[:4] for row in forecast] == [
        (1, date(2023, n, 1), 20, 2000) for n in (1, 2, 3)
    ]
    assert all(row[4] > 2000 for row in forecast)


def test_forecast_beats_naive_last_quarter_baseline(ledger):
    backtest = backtest_forecast(ledger.orders).toPandas()
    assert sorted(set(backtest.forecast_month)) == [
        date(2022, month, 1) for month in (10, 11, 12)
    ]
    totals = backtest.filter(like="_total").astype(float)
    errors = (
        totals[["forecast_total", "naive_total"]].sub(totals.actual_total, axis=0).abs()
    )
    assert errors.forecast_total.mean() < errors.naive_total.mean()
    assert (errors.forecast_total**2).mean() < 0.7 * (errors.naive_total**2).mean()
    assert (totals.actual_total > totals.high_total).mean() <= 0.1


def test_large_steady_supplier_forecast_is_not_shrunk_toward_small_suppliers(
    spark, ledger
):
    days = [date(2021 + month // 12, month % 12 + 1, 15) for month in range(6, 24)]
    large_orders = [
        (-1 - n, "PO001", None, Decimal(10**6), -1, day, 1)
        for n, day in enumerate(days)
    ]
    forecast_df = forecast_spend(
        ledger.orders.union(create_dataframe(spark, "purchase_orders", large_orders))
    )
    totals = [
        float(row.forecast_total)
        for row in forecast_df.where("supplier_id = -1").collect()
    ]
    assert totals == pytest.approx([10**6] * 3, rel=0.2)


@pytest.mark.parametrize("stray", ["2032-03-01", "2023-06-01", "0222-01-01"])
def test_outlier_date_does_not_shift_forecast_origin_or_totals(ledger, stray):
    def forecast_monthly_totals(orders_df) -> dict:
        by_month = forecast_spend(orders_df).groupBy("forecast_month")
        return dict(by_month.agg(F.sum("forecast_total").cast("double")).collect())

    first_order_id = ledger.orders.agg(F.min("order_id")).first()[0]
    corrupted_date = F.expr(
        f"IF(order_id = {first_order_id}, DATE '{stray}', order_date)"
    )
    corrupted_df = ledger.orders.withColumn("order_date", corrupted_date)
    assert forecast_monthly_totals(corrupted_df) == pytest.approx(
        forecast_monthly_totals(ledger.orders), rel=0.03
    )


def test_forecast_includes_full_history_up_to_origin_and_recurring_large_orders(spark):
    days = [date(2012 + month // 12, month % 12 + 1, 1) for month in range(120)]
    totals = {1: [10**5] * 2 + [100] * 118, 2: [10**5] + [100] * 119}
    orders = [
        (1000 * supplier + n, "PO001", None, Decimal(total), supplier, days[n], 1)
        for supplier in totals
        for n, total in enumerate(totals[supplier])
    ]
    forecast_df = forecast_spend(
        create_dataframe(spark, "purchase_orders", orders), 1, origin=days[99]
    )
    recurring, one_off = sorted(forecast_df.collect())
    assert recurring.forecast_month == days[100]
    assert (recurring.one_off_total, one_off.one_off_total) == (None, 10**5)
    forecast_totals = [float(row.forecast_total) for row in (recurring, one_off)]
    assert forecast_totals == pytest.approx([(2 * 10**5 + 9800) / 100, 100], rel=0.03)
