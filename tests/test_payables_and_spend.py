"""Test edge cases of the payables and spend jobs against small, hand-computed examples."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from orderloom.model import PAID, PENDING
from orderloom.plans.payables import matching, pending
from orderloom.plans.spend import analysis
from tests.support import create_dataframe, create_ledger, collect_rows

DAY = date(2022, 3, 1)


def order(order_id: int, supplier_id: int, total, order_date: date = DAY) -> tuple:
    return (order_id, "PO001", None, Decimal(total), supplier_id, order_date, 1)


def line(line_id: int, order_id: int, amount=0, reference: str = "PO001-1") -> tuple:
    return (line_id, order_id, None, Decimal(amount), 1, reference)


def invoice(
    invoice_id: int, line_id: int | None, amount, status=PENDING, **overrides
) -> dict:
    invoice_amount = None if amount is None else Decimal(amount)
    keys = {"invoice_id": invoice_id, "order_line_id": line_id}
    return keys | {"invoice_amount": invoice_amount, "status_id": status} | overrides


def test_reconciliation_counts_line_with_multiple_invoices_once(spark):
    ledger = create_ledger(
        spark,
        purchase_orders=[order(1, 1, 100), order(2, 1, 5)],
        order_lines=[line(1, 1, 30), line(2, 1, 50), line(3, 1, 7, "PO001-2")],
        invoices=[invoice(1, 2, 90, PAID), invoice(2, 2, -10), invoice(3, 3, None)],
    )
    assert sorted(collect_rows(matching.order_reconciliation(ledger))) == [
        (1, 100, 3, 87, 3, 80, 90, 13, 7),
        (2, 5, 0, 0, 0, 0, 0, 5, 0),
    ]
    assert collect_rows(matching.find_mismatched_lines(ledger)) == [
        (1, "PO001-2", 1, 7, None, "unbilled")
    ]


def test_duplicate_invoices_match_across_orders_only_for_same_supplier_and_amount(
    spark,
):
    invoice_data = [(1, "INV-7", 5), (2, " inv 7", 5), (1, "INV7", 6), (3, "INV7", 5)]
    invoice_data += [(1, "-", 5)] * 2
    ledger = create_ledger(
        spark,
        purchase_orders=[order(1, 1, 0), order(2, 1, 0), order(3, 2, 0)],
        order_lines=[line(n, n) for n in (1, 2, 3)],
        invoices=[
            invoice(n, line_id, amount, invoice_reference=reference)
            for n, (line_id, reference, amount) in enumerate(invoice_data)
        ],
    )
    assert collect_rows(matching.duplicate_invoices(ledger)) == [
        (1, 0, 1, "INV7", 5, 2)
    ]


def test_age_band_upper_bounds_are_inclusive(spark):
    ages = [-1, 0, 30, 31, 60, 61, 90, 91]
    dated_invoices = [
        invoice(age, None, age, invoice_date=DAY - timedelta(age)) for age in ages
    ]
    ledger = create_ledger(
        spark, invoices=[*dated_invoices, invoice(98, 5, None), invoice(99, 5, 1, PAID)]
    )
    assert dict(
        pending.compute_invoice_aging(ledger, DAY)
        .select("age_band", "pending_amount")
        .collect()
    ) == {
        "future": -1,
        "0-30": 0 + 30,
        "31-60": 31 + 60,
        "61-90": 61 + 90,
        "over 90": 91,
        "undated": 0,
    }


def test_pending_balance_uses_latest_change_per_day(spark):
    def make_change(change_id: int, day: int, op: str, row: dict) -> dict:
        return {
            "change_id": change_id,
            "changed_at": datetime(2023, 4, day),
            "op": op,
        } | row

    change_log = [
        make_change(2, 1, "U", invoice(1, None, 15)),
        make_change(1, 1, "U", invoice(1, None, 10, PAID)),
        *[make_change(3, 2, "D", invoice(2, None, 20))] * 2,
        make_change(4, 9, "U", invoice(2, None, None)),
    ]
    snapshot_df = create_dataframe(
        spark, "invoices", [invoice(1, None, 10), invoice(2, None, 20)]
    )
    balances_df = pending.compute_daily_pending_balance(
        snapshot_df, create_dataframe(spark, "invoice_changes", change_log)
    )
    assert sorted(collect_rows(balances_df)) == [
        (date(2023, 4, 1), 2, 35, 2),
        (date(2023, 4, 2), 1, 15, 1),
        (date(2023, 4, 9), 2, 15, 1),
    ]


def test_monthly_spend_treats_missing_months_as_zero_and_resets_year_to_date(spark):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 3, 9)]
    orders = [
        order(n, 1, total, day) for n, (total, day) in enumerate(zip([10, 4, 7], days))
    ]
    months = sorted(
        collect_rows(
            analysis.compute_monthly_spend(
                create_dataframe(spark, "purchase_orders", orders)
            )
        )
    )
    assert [row[-2:] for row in months] == [(10, 10), (4, -6), (11, 7)]


def test_tied_suppliers_have_same_rank_and_zero_total_gives_null_shares(spark):
    orders = [order(n, n, total) for n, total in enumerate([5, 5, -10])]
    ranking = sorted(
        collect_rows(
            analysis.rank_suppliers_by_spend(
                create_dataframe(spark, "purchase_orders", orders)
            )
        )
    )
    assert ranking == [(0, 5, 1, 10, None), (1, 5, 1, 10, None), (2, -10, 3, 0, None)]


def test_outliers_exceed_fifty_times_lower_median_of_at_least_five_orders(spark):
    totals = {1: [1, 1, 2, 3, 100, "100.01"], 2: [0, -1, 1, 1, 1, 999]}
    orders = [
        order(10 * key + n, key, total)
        for key in totals
        for n, total in enumerate(totals[key])
    ]
    outliers_df = analysis.find_amount_outliers(
        create_dataframe(spark, "purchase_orders", orders)
    )
    assert collect_rows(outliers_df) == [(15, 1, Decimal("100.01"), 2, 6)]
