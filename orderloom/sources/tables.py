"""Readers for the input tables, using explicit schemas.

A data directory contains one `<table>.parquet` per table, either a file or a folder of files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.model import (
    INVOICES,
    LEDGER_TABLES,
    LINES,
    MONEY,
    ORDERS,
    SUPPLIERS,
    RAW_COLUMNS,
    Table,
)
from orderloom.sources.scratch import materialize

DRAFT_MONEY_TYPE = "decimal(18,4)"

_RAW_COLUMNS_DDL = ", ".join(f"{name} string" for name in RAW_COLUMNS)

SCHEMAS = {
    "order_staging": f"src_seq bigint, extract_id bigint, {_RAW_COLUMNS_DDL}",
    "staging_csv": "record_id bigint, file_name string, line_no bigint, raw_line string",
    "order_feed": f"entry_id bigint, entered_at timestamp_ntz, received_at timestamp_ntz, {_RAW_COLUMNS_DDL}",
    "invoice_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, op string, "
        + INVOICES.schema
    ),
    **{table.name: table.schema for table in LEDGER_TABLES},
    **{
        table.draft_name: "row_id bigint, "
        + table.schema.replace(MONEY, DRAFT_MONEY_TYPE)
        for table in LEDGER_TABLES
    },
}

# In these tables an empty string means no value was entered. Other tables are read as is.
_EMPTY_AS_NULL_TABLES = {
    "order_staging",
    "order_feed",
    *(table.draft_name for table in LEDGER_TABLES),
}


class Ledger:
    """The four entity tables, from any source. Each table is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Ledger:
        """Create a ledger from DataFrames keyed by table name."""
        return cls(lambda table: dfs[table.name])

    def replacing(self, **dfs: DataFrame) -> Ledger:
        """Return a copy of this ledger with the named tables replaced."""
        return Ledger(
            lambda table: dfs[table.name] if table.name in dfs else self[table]
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def suppliers(self) -> DataFrame:
        return self[SUPPLIERS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def invoices(self) -> DataFrame:
        return self[INVOICES]


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return empty_as_null(df) if name in _EMPTY_AS_NULL_TABLES else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return empty_as_null(df) if name in _EMPTY_AS_NULL_TABLES else df


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized table of manually entered order headers and lines to be migrated."""
    return read_table(spark, data_dir, "order_staging")


def as_staging(df: DataFrame) -> DataFrame:
    """Cast the raw columns from another source, such as a database, to the staging schema.

    If `src_seq` is missing, rows are numbered in read order and materialized to scratch storage,
    so every stage sees the same order and the source is read only once.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_to_string(name: str) -> str:
        is_date = dtypes.get(name, "").startswith(("date", "timestamp"))
        return (
            f"date_format({name}, 'dd-MM-yyyy')"
            if is_date
            else f"CAST({name} AS string)"
        )

    defaults = {"src_seq": "monotonically_increasing_id()", "extract_id": "0"}
    id_exprs = {
        name: name if name in dtypes else default for name, default in defaults.items()
    }
    staging = df.selectExpr(
        *(f"CAST({expr} AS bigint) AS {name}" for name, expr in id_exprs.items()),
        *(f"{cast_to_string(name)} AS {name}" for name in RAW_COLUMNS),
    )
    return empty_as_null(
        staging if "src_seq" in dtypes else materialize(staging, "staging")
    )


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the normalized tables used by reports."""
    return Ledger(lambda table: read_table(spark, data_dir, table.name))


def read_drafts(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the unvalidated draft ledger submitted for loading. Each row has a `row_id`."""
    return Ledger(lambda table: read_table(spark, data_dir, table.draft_name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(row_type), {"mode": "FAILFAST"}))
    )
