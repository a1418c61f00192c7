"""Ranks and exact medians that scale to very large groups and heavily tied values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.numbering import running_totals

# Monetary amounts are below 10^10 cents, so two levels of this block width cover the range.
_CENTS_PER_BLOCK = 10**5
_MAX_CENTS = 10**10 - 1


def filter_by_rank(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the rows of rank n, whose non-null `value_col` is exceeded by exactly n - 1 rows.

    Rank n exists only if the n-th largest value differs from the one before it. Each task
    returns its local top n, which avoids a full shuffle or sort. The value at rank n is then
    broadcast to select all rows tied on it.
    """
    if n < 1:
        raise ValueError(f"A rank counts from 1, not {n}")
    top_n = df.select(value_col).orderBy(F.desc(value_col)).limit(n)
    nth_value = (
        top_n.agg(F.expr(f"sort_array(collect_list({value_col}), false) AS greatest"))
        .filter(f"array_position(greatest, array_min(greatest)) = {n}")
        .selectExpr(f"array_min(greatest) AS {value_col}")
    )
    return df.join(F.broadcast(nth_value), value_col, "left_semi")


def top_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked 1 to n per key by descending `value_col`, adding `rank_col`.

    Filtering on rank would shuffle all tied rows of a key to one task. Filtering on row number
    limits each task's output to n rows per key, which still covers every value ranked 1 to n.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    ranked_values = (
        df.select(*keys, value_col, F.row_number().over(rank_window).alias(rank_col))
        .filter(f"{rank_col} <= {n}")
        .groupBy(*keys, value_col)
        .agg(F.min(rank_col).alias(rank_col))
    )
    return lookup(df, ranked_values, [*keys, value_col], "inner")


def rank_by_amount(
    df: DataFrame, amount_col: str, max_cents: int = _MAX_CENTS
) -> DataFrame:
    """Add `rank` by descending amount and `cumulative`, the running total through that rank.

    Rows are aggregated by amount first and then accumulated in blocks, so neither the ranking
    nor a large group of ties runs in a single task. Amounts must be non-null and must not exceed
    `max_cents` in absolute value.
    """
    amount_totals = df.groupBy(amount_col).agg(
        F.expr("count(*) AS tied"),
        F.expr(f"sum({amount_col}) AS step"),
        F.expr(f"CAST({amount_col} * -100 AS decimal(22,0)) AS place"),
    )
    cumulative_totals = running_totals(
        amount_totals,
        "place",
        {"ranked": "tied", "cumulative": "step"},
        max_cents,
        width=_CENTS_PER_BLOCK,
    )
    ranks = cumulative_totals.selectExpr(
        amount_col, "ranked - tied + 1 AS rank", "cumulative"
    )
    return lookup(df, ranks, [amount_col], "inner")


def lower_medians(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Return the exact lower `median` of a non-null money column and the group `size` per key.

    Rows are counted per amount first. The counts are then accumulated in blocks of amounts, so
    no single task sorts or holds all amounts for a key.
    """
    counts = df.groupBy(*keys, amount_col).agg(F.expr("count(*) AS copies"))
    group_sizes = counts.groupBy(*keys).agg(F.expr("sum(copies) AS size"))
    cumulative_counts = running_totals(
        counts.selectExpr("*", f"CAST({amount_col} * 100 AS bigint) AS cents"),
        "cents",
        {"reached": "copies"},
        reach=_MAX_CENTS,
        within=keys,
        width=_CENTS_PER_BLOCK,
    )
    return (
        lookup(cumulative_counts, group_sizes, keys, "inner")
        .filter("(size + 1) div 2 BETWEEN reached - copies + 1 AND reached")
        .selectExpr(*keys, f"{amount_col} AS median", "size")
    )
