"""Strict line-by-line parsing of delivered CSV files.

Spark's CSV reader tolerates stray quotes and does not report line numbers. A rejected delivery
must identify the exact invalid lines, so each line is read as text and validated with a regex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as `record_id`, `file_name`, `line_no` and `raw_line`.

    Large files are read in parallel splits. `line_no` is the position within the split plus the
    line count of the file's earlier splits; `record_id` is sequential across files, in name order.
    The windows process only one row per split, a list Spark already holds to plan the scan.
    """
    scanned = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS scan_id",
        "value AS raw_line",
    )
    lines = materialize(scanned, "delivered-lines")
    split_stats = lines.groupBy("file_name", "split_start").agg(
        F.expr("count(*) AS size"), F.expr("max(scan_id) AS last_id")
    )
    offsets = split_stats.selectExpr(
        "file_name",
        "split_start",
        "sum(size) OVER (ORDER BY file_name, split_start) - last_id AS to_record",
        "sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - last_id AS to_line",
    )
    return lookup(lines, offsets, ["file_name", "split_start"]).selectExpr(
        "scan_id + to_record AS record_id",
        "file_name",
        "scan_id + to_line AS line_no",
        "raw_line",
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `well_formed` flag and the parsed string `columns`, dropping headers and empty lines.

    A line is well formed if it has one field per column, each either free of commas and quotes
    or fully quoted with inner quotes doubled. Empty fields and fields of malformed lines are null.
    """
    line_pattern = (
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    tokenized = (
        lines.filter("line_no <> 1 AND raw_line <> ''")
        .selectExpr("*", f"raw_line RLIKE r'{line_pattern}' AS well_formed")
        .selectExpr(
            "*",
            f"IF(well_formed, regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),'), NULL) AS fields",
        )
    )
    exprs = (
        f"{_unquote_sql(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(columns)
    )
    return tokenized.selectExpr(*lines.columns, "well_formed", *exprs)


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""
