"""Synthetic ledger data with known signal and edge-case rows, for testing the models."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

BASE_PRICES = {"bolts": 2, "chairs": 90, "crêpe pans": 400, "generators": 7000}
GRADE_MULTIPLIERS = {"used": 0.5, "standard": 1, "premium": 3}


def generate_tables_with_signal() -> dict[str, list[tuple]]:
    """Generate tables with per-supplier invoice lags and hold rates, and per-product prices."""
    rng = Random(7)
    orders, lines, invoices = [], [], []
    for order_id in range(1500):
        supplier_id = int(120 * rng.random() ** 2)
        order_date = date(2021, 7, 1) + timedelta(rng.randrange(549))
        total = 0
        for _ in range(rng.randrange(4)):
            quantity = rng.randint(1, 20)
            grade = rng.choice(list(GRADE_MULTIPLIERS))
            product = rng.choice(list(BASE_PRICES))
            amount = Decimal(
                round(
                    quantity
                    * GRADE_MULTIPLIERS[grade]
                    * BASE_PRICES[product]
                    * rng.uniform(0.9, 1.1)
                )
            )
            total += amount
            invoice_date = order_date + timedelta(
                10 * (supplier_id % 7) + rng.randrange(5)
            )
            status = 2 if rng.random() < (0.7 if supplier_id % 3 == 0 else 0.05) else 1
            line_id = len(lines)
            lines.append(
                (
                    line_id,
                    order_id,
                    f"{quantity} x {grade} {product}",
                    amount,
                    4,
                    "PO001-1",
                )
            )
            invoices.append(
                (line_id, None, invoice_date, status, None, amount, None, line_id)
            )
        orders.append(
            (order_id, "PO001", None, Decimal(total), supplier_id, order_date, 2)
        )

    for n in range(1, 31):
        description = rng.choice([None, "", "0 x", "倉庫"])
        lines.append((-n, rng.randrange(1600), description, Decimal(n % 3 - 1), 9, ""))
        invalid_date = rng.choice([None, date(2021, 1, 1)])
        status = rng.choice([None, 7])
        line_id = -n if n < 5 else None
        invoices.append((-n, "", invalid_date, status, "", None, "", line_id))
    return {"purchase_orders": orders, "order_lines": lines, "invoices": invoices}
