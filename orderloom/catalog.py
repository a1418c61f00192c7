"""Registry of built-in queries, used by the CLI and by tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function in these modules takes a SparkSession and a data directory.
QUERY_MODULES = (
    "orderloom.plans.intake.queries",
    "orderloom.plans.integrity.queries",
    "orderloom.plans.migration.queries",
    "orderloom.plans.reports.queries",
    "orderloom.plans.upkeep.queries",
    "orderloom.plans.payables.queries",
    "orderloom.plans.spend.queries",
    "orderloom.plans.suppliers.queries",
    "orderloom.plans.predictions.queries",
    "orderloom.streaming.queries",
    "orderloom.plans.listings.staging",
    "orderloom.plans.listings.orders",
    "orderloom.plans.listings.invoices",
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
