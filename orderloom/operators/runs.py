"""Find runs of consecutive equal values per key (gaps and islands).

A window partitioned by key would put all of a key's rows in one task. Instead, rows are
range-partitioned by key and sort order, which splits a hot key into slices. Each window covers one
slice and gets its boundary values from a summary with one row per key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize


def collapse_runs(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per run of consecutive equal `value_cols`, using null-safe equality.

    The result has the key, the values, a 1-based `run_no`, `run_length`, and the structs
    `run_start` and `next_start`, which hold `order_cols` for the first row of this run and of the
    next. `key` must be non-null and `order_cols` must be unique per key. By default, Spark chooses
    the number of partitions.
    """
    packed = df.select(
        key, F.struct(*order_cols).alias("at"), F.struct(*value_cols).alias("value")
    )
    partitioned = packed.repartitionByRange(
        *([num_partitions] if num_partitions else []), key, "at"
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )
    run_starts = materialize(_find_run_starts(sliced, key), "run-starts")

    key_window = Window.partitionBy(key).orderBy("slice")
    slice_window = Window.partitionBy(key, "slice").orderBy("start")
    slice_summary = (
        run_starts.groupBy(key, "slice")
        .agg(F.expr("count(*) AS runs"), F.expr("min(start) AS first_start"))
        .select(
            key,
            "slice",
            (F.sum("runs").over(key_window) - F.col("runs")).alias("runs_before"),
            F.lead("first_start").over(key_window).alias("start_after"),
        )
    )
    numbered_runs = run_starts.join(slice_summary, [key, "slice"]).withColumns(
        {
            "run_no": F.col("runs_before") + F.row_number().over(slice_window),
            "next": F.coalesce(F.lead("start").over(slice_window), "start_after"),
        }
    )
    return numbered_runs.selectExpr(
        key,
        "value.*",
        "run_no",
        "coalesce(next.position, key_rows + 1) - start.position AS run_length",
        "start.at AS run_start",
        "next.at AS next_start",
    )


def _find_run_starts(sliced: DataFrame, key: str) -> DataFrame:
    """Return the rows whose value differs from the previous row's, with their position per key."""
    key_window = Window.partitionBy(key).orderBy("slice")
    slice_window = Window.partitionBy(key, "slice").orderBy("at")
    slice_summary = (
        sliced.groupBy(key, "slice")
        .agg(F.expr("count(*) AS size"), F.expr("max_by(value, at) AS last_value"))
        .select(
            key,
            "slice",
            (F.sum("size").over(key_window) - F.col("size")).alias("rows_before"),
            F.lag("last_value").over(key_window).alias("value_before"),
            F.sum("size").over(Window.partitionBy(key)).alias("key_rows"),
        )
    )
    lagged = sliced.join(slice_summary, [key, "slice"]).withColumns(
        {
            "position": F.col("rows_before") + F.row_number().over(slice_window),
            "previous": F.coalesce(F.lag("value").over(slice_window), "value_before"),
        }
    )
    return lagged.filter("previous IS DISTINCT FROM value").selectExpr(
        key, "slice", "value", "key_rows", "struct(position, at) AS start"
    )
