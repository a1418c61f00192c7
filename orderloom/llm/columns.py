"""Column helpers for transforming DataFrames that may have arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, blocking filter pushdown that would recompute its fields."""
    return F.inline(F.array(struct_col))


class Workspace:
    """A DataFrame with its columns aliased to internal names, plus a transform's named inputs.

    The transform can add temporary columns to `rows` without colliding with the caller's columns.
    """

    def __init__(self, df: DataFrame, **inputs: Column):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def finish(self, rows: DataFrame, *outputs: str, **computed: Column) -> DataFrame:
        """Restore the caller's columns and append the outputs, replacing any with the same name."""
        output_cols = {name: F.col(name) for name in outputs} | computed
        replaced = {name.lower() for name in output_cols}
        passthrough = [
            pair for pair in self._names.items() if pair[1].lower() not in replaced
        ]
        return rows.select(
            *(F.col(internal_name).alias(name) for internal_name, name in passthrough),
            *(value.alias(name) for name, value in output_cols.items()),
        )
