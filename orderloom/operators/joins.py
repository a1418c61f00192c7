"""Skew-tolerant lookups, unions and per-key deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_VALUES = 1000
MAX_BROADCAST_KEY_BYTES = 2**25


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on a key or on null, to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise
    splits skewed partitions of `df` across tasks. It only splits if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A plain join to an
    aggregated table, or one followed by an aggregation on the same key, therefore processes a hot
    key in one task. This join keeps skew handling available by joining on copies of the keys that
    the planner cannot trace. The keys of `df` are returned, so filters push down to its scan.
    """
    # `greatest` skips nulls, so this is an identity expression that the optimizer does not remove.
    key_copies = {f"_lookup_{key}": F.expr(f"greatest(`{key}`, NULL)") for key in keys}
    joined_df = df.withColumns(key_copies).join(
        lookup_df.withColumns(key_copies).drop(*keys), list(key_copies), how
    )
    return joined_df.selectExpr(*keys, f"* EXCEPT ({', '.join([*keys, *key_copies])})")


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` so that multiple consumers in one plan can reuse the shuffle.

    Blocks pruning of the non-key columns, so every consumer requests an identical exchange.
    """
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    return df.repartition(*keys).selectExpr(
        *keys, f"inline(array(struct({value_cols_sql})))"
    )


def lookup_unique_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add `value` from the unique matching row in `lookup_df`, and the match count as `matches`.

    `value` is null for zero or multiple matches, so rows are never duplicated or matched arbitrarily.
    """
    candidates_df = lookup_df.groupBy(*keys).agg(
        F.expr(f"IF(count(*) = 1, min({value}), NULL) AS {value}"),
        F.expr("count(*) AS matches"),
    )
    return lookup(df, candidates_df, keys).withColumn(
        "matches", F.expr("coalesce(matches, 0)")
    )


def lookup_max(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the maximum `value` among matching rows in `lookup_df`, or null if there is no match."""
    return lookup(df, lookup_df.groupBy(*keys).agg(F.max(value).alias(value)), keys)


def semi_join(
    df: DataFrame, other_df: DataFrame, key: str, eager: bool = True
) -> DataFrame:
    """Return rows whose `key` is in `other_df`, via `build_key_filter` if `eager`, else lazily."""
    if eager:
        return build_key_filter(other_df, [key])(df)
    return lookup(df, other_df.select(key).distinct(), [key], "semi")


def build_key_filter(
    other_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys in `other_df`, inspected eagerly.

    Up to `MAX_FILTER_VALUES` keys are pushed down to the scan as an IN filter. Above that, only
    their range is pushed down and the keys are semi-joined: broadcast if small, otherwise shuffled.
    """
    keys_df = other_df.select(*keys).distinct()
    key_rows = keys_df.take(MAX_FILTER_VALUES + 1)
    if use_in_filter := len(key_rows) <= MAX_FILTER_VALUES:
        predicates = [
            F.col(key).isin([_to_literal(row[key]) for row in key_rows]) for key in keys
        ]
        size_bytes = sum(len(str(row)) for row in key_rows)
    else:
        row_size_sql = " + ".join(f"32 + octet_length(string(`{key}`))" for key in keys)
        range_exprs = (F.struct(F.min(key), F.max(key)) for key in keys)
        size_bytes, *key_bounds = keys_df.agg(
            F.expr(f"coalesce(sum({row_size_sql}), 0)"), *range_exprs
        ).first()
        predicates = [
            F.col(key).between(*map(_to_literal, bounds))
            for key, bounds in zip(keys, key_bounds)
        ]
    if size_bytes <= MAX_BROADCAST_KEY_BYTES:
        keys_df = F.broadcast(keys_df.dropna())

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned_df = df.filter(
            reduce(lambda acc, predicate: acc & predicate, predicates)
        )
        if use_in_filter and len(keys) == 1:
            return pruned_df
        return pruned_df.join(keys_df, list(keys), "semi").select(df.columns)

    return apply_filter


def _to_literal(value: object) -> Column:
    """Convert a collected key to a literal.

    Dates are passed as strings because very early dates fail to convert to the JVM.
    """
    return (
        F.lit(value.isoformat()).cast("date") if type(value) is date else F.lit(value)
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys are not in `other_df`, using null-safe equality."""
    other_keys_df = other_df.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))
    join_condition = " AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    return df.join(other_keys_df, F.expr(join_condition), "left_anti")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_cols`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def filter_newer_rows(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return rows with no match in `existing_df`, or newer than their match by `order_cols`.

    Keys must be unique on both sides. Prefilter a large `existing_df` with `build_key_filter`.
    """
    version_sql = f"struct({', '.join(order_cols)})"
    joined_df = df.join(
        existing_df.selectExpr(*keys, f"{version_sql} AS _known"), list(keys), "left"
    )
    return joined_df.filter(f"_known IS NULL OR {version_sql} > _known").drop("_known")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
