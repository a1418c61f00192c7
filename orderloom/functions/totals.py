"""Exact decimal totals that default to zero instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.model import MONEY_TOTAL


def money_or_zero(amount: str) -> Column:
    """Cast a money expression to `MONEY_TOTAL`, replacing null with 0."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})")


def money_total(amount: str, where: str | None = None) -> Column:
    """Sum a money column, optionally filtered by a SQL predicate."""
    return money_or_zero(
        f"sum({amount})" + (f" FILTER (WHERE {where})" if where else "")
    )
