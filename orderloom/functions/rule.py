"""Define a rule once for use from both the DataFrame API and SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Rule:
    """A scalar function defined as a Spark SQL expression.

    `rule("col")` returns a Column, `rule.sql("col")` returns SQL to nest in another rule, and
    `rule.register(spark)` registers it as a SQL function. Spark inlines the expression in every
    case, so a rule always runs within generated code.
    """

    def __init__(self, build_sql: Callable[[str], str], takes: str, returns: str):
        self.sql = build_sql
        self.name = build_sql.__name__
        self.takes = takes
        self.returns = returns
        update_wrapper(self, build_sql)

    def __call__(self, operand: str) -> Column:
        """Apply the rule to a column name or SQL expression."""
        return F.expr(self.sql(operand))

    def register(self, spark: SparkSession) -> None:
        """Register the rule as a temporary SQL function in this session."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}(operand {self.takes}) "
            f"RETURNS {self.returns} RETURN {self.sql('operand')}"
        )


def rule(
    takes: str = "string", returns: str = "string"
) -> Callable[[Callable[[str], str]], Rule]:
    """Return a decorator that wraps a single-operand SQL expression builder in a `Rule`."""
    return lambda build_sql: Rule(build_sql, takes, returns)
