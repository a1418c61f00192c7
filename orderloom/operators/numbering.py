"""Gapless keys, running totals and previous rows without a window over the whole table.

Rows are ordered by a whole-number position that does not repeat. Positions are cut into blocks
of a fixed width, so no block can exceed twice that many rows, however they are spread. A row's
total is its running total within its block plus the total of all earlier blocks, and the
latter is the same problem over one row per block. Nothing depends on the layout of the input,
so a recomputed task gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WIDTH = 2**14


def get_max_abs(rows: DataFrame, position: str) -> int:
    """The greatest magnitude in a column of whole numbers, or 0. This runs a job."""
    lowest, highest = rows.agg(F.min(position), F.max(position)).first()
    return int(max(-(lowest or 0), highest or 0))


def running_totals(
    rows: DataFrame,
    position: str,
    totals: Mapping[str, str],
    reach: int,
    within: Sequence[str] = (),
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add, for each name in `totals`, the sum of its SQL expression up to and with this row.

    Sums restart for each combination of `within`, in which `position` must be unique. None of
    these may be null. `reach` must be at least the greatest magnitude of a position; it sets
    the number of levels. `rows` is read twice, so it should be cheap or cached.
    """
    block = f"{position}_block"
    keys = [*within, block]
    blocked = rows.selectExpr("*", f"{position} div {width} AS {block}")
    frame = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {position} ROWS UNBOUNDED PRECEDING"
    )
    sums = {name: f"sum({term}) OVER ({frame})" for name, term in totals.items()}
    if reach >= width:
        blocks = blocked.groupBy(*keys).agg(
            *(
                F.expr(f"sum({term}) AS {name}_in_block")
                for name, term in totals.items()
            )
        )
        through = {f"{name}_through": f"{name}_in_block" for name in totals}
        offsets = running_totals(
            blocks, block, through, reach // width, within, width
        ).selectExpr(
            *keys,
            *(f"{name}_through - {name}_in_block AS {name}_before" for name in totals),
        )
        # The window needs the rows shuffled by block anyway, so the join shares that shuffle.
        blocked = blocked.join(offsets.hint("shuffle_hash"), keys)
        sums = {name: f"{name}_before + {in_block}" for name, in_block in sums.items()}
    return blocked.selectExpr(
        *rows.columns, *(f"{sums[name]} AS {name}" for name in totals)
    )


def with_previous(
    rows: DataFrame,
    position: str,
    value: str,
    name: str,
    reach: int,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add `name`: the never-null SQL `value` of the row before, or null for the very first row.

    A block's first row takes it from the last row of the nearest block before it, so gaps in the
    positions do not matter. The other arguments are as in `running_totals`.
    """
    block = f"{position}_block"
    carried = f"{name}_carried"
    blocked = rows.selectExpr("*", f"{position} div {width} AS {block}")
    previous = f"lag({value}) OVER (PARTITION BY {block} ORDER BY {position})"
    if reach >= width:
        lasts = blocked.groupBy(block).agg(
            F.expr(f"max_by({value}, {position}) AS {name}_last")
        )
        handed_on = with_previous(
            lasts, block, f"{name}_last", carried, reach // width, width
        )
        blocked = blocked.join(
            handed_on.select(block, carried).hint("shuffle_hash"), block
        )
        previous = f"coalesce({previous}, {carried})"
    return blocked.selectExpr(*rows.columns, f"{previous} AS {name}")


def number_rows(
    rows: DataFrame, position: str, name: str, after: int = 0, reach: int | None = None
) -> DataFrame:
    """Add `name`, counting from `after + 1` by ascending `position`, which is unique."""
    reach = get_max_abs(rows, position) if reach is None else reach
    numbered = running_totals(rows, position, {name: "1"}, reach)
    return numbered.withColumn(name, F.expr(f"{name} + {after}")) if after else numbered


def get_max_key(rows: DataFrame, key: str) -> int:
    """The key that new rows continue from: the highest in use, or 0. This runs a job."""
    return rows.agg(F.max(key)).first()[0] or 0
