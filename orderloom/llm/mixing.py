"""Curriculum data mixing, where each source's sampling weight varies over the course of training.

Training progress runs from 0 to 1. The integral of a source's weight schedule determines its share
of the token budget, and the integral up to a given time is its cumulative token demand. Each
source's documents are shuffled, then scheduled at the time when that demand reaches them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import WORD, Workspace, column, let, text_or_empty
from orderloom.operators.joins import lookup
from orderloom.operators.numbering import number_rows
from orderloom.sources.scratch import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")
MAX_BROADCAST_FILES = 200_000

# The type of `cell` as read from Parquet. Casting the join key to it would add a shuffle.
_CELL_TYPE = "struct<origin: struct<source: string>, block: bigint>"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Assign schedules round-robin to the sources in `docs`, sorted by code point, nulls last."""
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    sources = docs.select(column(source).cast("string").alias("source")).distinct()
    sorted_df = sources.orderBy(F.asc_nulls_last("source"))
    # These IDs depend on the sort's partitioning, so materialize them to keep all reads consistent.
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "sources"
    )
    schedule = schedule_array[(F.col("turn") - 1) % len(schedules)].alias("schedule")
    return number_rows(indexed_df, "place", "turn").select("source", schedule)


def plan_mixture(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `positions` (the row's training times).

    `schedules` has one row per `source`, whose `schedule` holds weights at evenly spaced times,
    interpolated linearly. `size` is a row's token count and defaults to the word count of `text`.
    The token budget, `budget` times the total size, is allocated to sources by mean weight. Each
    `target` is capped at `max_epochs` times the source's size, and the excess is redistributed to
    the other sources. Rows are never truncated. When the next row no longer fits, the source ends
    with the row closest in size to the remainder, missing its target by at most half that next row.

    Null is treated as a regular source. Sources without a schedule get no tokens. Rows with null or
    empty text have size 0 and no positions. Each source is ordered deterministically by a hash of
    `key`, size and `seed`. Rows with null keys are included, and duplicate rows are adjacent. Empty
    input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1"
        )
    size = F.regexp_count(text_or_empty("text"), F.lit(WORD)) if size is None else size
    source_key = F.struct(column(source).cast("string").alias("source"))
    size = F.greatest(size.cast("bigint"), F.lit(0))
    workspace = Workspace(docs, id=column(key), origin=source_key, size=size)
    # Hashing into sqrt(n) blocks limits both running totals below to about sqrt(n) rows per window.
    bucketed_df = workspace.rows.selectExpr(
        "* EXCEPT (id, origin)",
        f"xxhash64(id, size, {seed}L) AS lot",
        f"CAST((origin, pmod(lot, {math.isqrt(docs.count()) + 1})) AS {_CELL_TYPE}) AS cell",
    )
    sizes = materialize(bucketed_df.select("cell", "lot", "size"), "sizes")
    cell_sizes = sizes.groupBy("cell").agg(F.sum("size").alias("cell_size"))
    cell_sizes = cell_sizes.withColumn("origin", F.col("cell.origin"))
    running_total = F.sum("cell_size").over(
        Window.partitionBy("origin").orderBy("cell.block")
    )
    offsets = lookup(
        cell_sizes.withColumn("offset", running_total - F.col("cell_size")),
        _compute_targets(cell_sizes, schedules, budget, max_epochs),
        ["origin"],
    )
    offsets = materialize(offsets, "offsets")
    gap_fillers = _find_gap_fillers(_with_cumulative_tokens(sizes, offsets))
    cumulative_df = _with_cumulative_tokens(
        bucketed_df, materialize(lookup(offsets, gap_fillers, ["origin"]), "offsets")
    )

    token_midpoints = F.expr(
        f"""array_compact(array_append(
            transform(sequence(0, {max_epochs - 1}), epoch ->
                IF(size > 0 AND epoch * source_size + served <= target,
                   epoch * source_size + served - size / 2, NULL)),
            IF(size > 0 AND served = closer.served, target - closer.gap + size / 2, NULL)))"""
    )
    positions = F.transform(
        token_midpoints, lambda midpoint: _invert_schedule(midpoint / F.col("target"))
    )
    plan = cumulative_df.withColumn("positions", positions)
    plan = plan.withColumn("taken", F.col("size") * F.size("positions"))
    return workspace.finish(plan, *PLAN_COLUMNS)


def training_order(plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode a plan into one row per position, with `epoch` and `position`, sorted by position.

    Rows without a position are dropped, and ties are broken by `key`. Existing `epoch` and
    `position` columns are replaced.
    """
    workspace = Workspace(plan, positions=F.col("positions"), tie=column(key))
    exploded_df = workspace.rows.select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return workspace.finish(
        exploded_df.orderBy("position", "tie"), "epoch", "position"
    ).drop(*PLAN_COLUMNS)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add `sequence`, a zero-based row index across Parquet files ordered by file name.

    This recovers the write order of a sorted table, which a scan does not preserve. Rows that are
    not read directly from files have no stored order and get null.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("sequence", F.lit(None).cast("bigint"))
    workspace = Workspace(df, file=metadata["file_path"], row=metadata["row_index"])
    # Only one row per file, and Spark already holds the file listing in memory.
    files = workspace.rows.groupBy("file").agg(F.expr("max(row) + 1 AS rows"))
    files = files.selectExpr(
        "file", "sum(rows) OVER (ORDER BY file) - rows AS rows_before"
    )
    can_broadcast = len(df.inputFiles()) <= MAX_BROADCAST_FILES
    joined_df = workspace.rows.join(
        F.broadcast(files) if can_broadcast else files, "file"
    )
    return workspace.finish(joined_df, sequence=F.col("rows_before") + F.col("row"))


def _with_cumulative_tokens(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add per-source statistics and `served`, the source's inclusive running token total."""
    cell_window = Window.partitionBy("cell").orderBy("lot", "size")
    running_total = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window already requires partitioning by cell, so the join shares that shuffle.
    joined_df = df.join(offsets.hint("shuffle_hash"), "cell")
    return joined_df.withColumn("served", F.col("offset") + running_total)


def _find_gap_fillers(df: DataFrame) -> DataFrame:
    """Find the token `gap` left by each source's last epoch and the unused row that best fits it."""
    df = df.filter("size > 0").withColumn("cut", F.try_mod("target", "source_size"))
    gaps = df.groupBy("origin").agg(
        F.expr("min(cut - IF(served <= cut, served, 0)) AS gap")
    )
    candidates = lookup(df.filter("served > cut"), gaps, ["origin"]).filter(
        "size < 2 * gap"
    )
    best_fit = F.expr("min_by((served, gap), (abs(size - gap), served)) AS closer")
    return candidates.groupBy("origin").agg(best_fit)


def _compute_targets(
    cell_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, token target, schedule knots and cumulative area per knot."""
    source_sizes = cell_sizes.groupBy("origin").agg(
        F.sum("cell_size").alias("source_size")
    )
    validated_schedules = schedules.groupBy(
        F.expr("struct(string(source) AS source)").alias("origin")
    ).agg(
        F.expr(
            """IF(count(*) = 1 AND every(forall(schedule, weight -> (weight >= 0) IS TRUE)),
                CAST(first(schedule) AS array<double>),
                raise_error('Each source takes one schedule, of weights of 0 or more')) AS given"""
        )
    )
    knots_sql = """CASE WHEN size(given) > 1 THEN given
        ELSE array_repeat(coalesce(get(given, 0), 0D), 2) END"""
    areas_sql = """aggregate(sequence(1, size(knots) - 1), array(0D), (areas, at) ->
        array_append(areas, areas[at - 1] + (knots[at - 1] + knots[at]) / 2))"""
    sources = (
        source_sizes.join(validated_schedules, "origin", "left")
        .selectExpr("origin", "source_size", f"{knots_sql} AS knots")
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(knots) - 1)"))
        .withColumn("ceiling", F.col("source_size") * float(max_epochs))
    )
    sources = materialize(sources, "sources")
    tokens_per_weight = _solve_tokens_per_weight(sources, budget)
    target = F.when(
        F.col("weight") > 0, F.least("ceiling", F.col("weight") * tokens_per_weight)
    )
    return sources.withColumn("target", F.coalesce(target, F.lit(0.0)))


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the tokens per unit weight at which the capped targets sum to the budget."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            # Sum as decimal so the result does not depend on task completion order.
            F.sum(F.when(~is_capped, F.col("weight")).cast("decimal(38,18)")),
        ).first()
        if not uncapped_weight:
            return tokens_per_weight
        if (
            next_estimate := (budget * total_tokens - capped_tokens)
            / float(uncapped_weight)
        ) <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def _invert_schedule(fraction: Column) -> Column:
    """Invert the integrated schedule to find when a source reaches `fraction` of its target."""
    knots, areas = F.col("knots"), F.col("areas")
    target_area = fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remainder = target_area - areas[segment]
        weight = knots[segment]
        slope = knots[segment + 1] - weight
        # Solve weight * x + slope * x^2 / 2 = remainder in a form that also handles zero slope.
        sqrt_discriminant = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0))
        )
        return (segment + 2 * remainder / (weight + sqrt_discriminant)) / (
            F.size(knots) - 1
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
