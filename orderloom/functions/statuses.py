"""Map between status names and codes. The mappings are constants, so no join is needed."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_code(column: str, statuses: Mapping[int, str]) -> Column:
    """Map a status name to its code; null unless the name matches exactly."""
    cases = " ".join(f"WHEN '{name}' THEN {code}L" for code, name in statuses.items())
    return F.expr(f"CASE {column} {cases} END")


def status_name(column: str, statuses: Mapping[int, str]) -> Column:
    """Map a status code to its name; null for an unknown code."""
    cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in statuses.items())
    return F.expr(f"CASE {column} {cases} END")
