"""Helpers for creating test data and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from orderloom.model import LEDGER_TABLES
from orderloom.sources.tables import SCHEMAS, Ledger

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from a DDL schema or input table name. Omitted columns are null."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    assert all(record.keys() <= fields.keys() for record in records)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def create_ledger(spark: SparkSession, **tables: list) -> Ledger:
    names = [table.name for table in LEDGER_TABLES]
    return Ledger.of(
        **{name: create_dataframe(spark, name, tables.get(name, [])) for name in names}
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_rows(result)
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def count_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its jobs write to shuffles and output files."""
    return _sum_stage_metric(
        spark, action, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def count_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes its jobs write."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], get_metric: Callable
) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    total = 0
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        # In long sessions the status store evicts skipped stages first. They wrote no data.
        with suppress(Py4JJavaError):
            total += get_metric(status_store.lastStageAttempt(stage_id))
    assert total > 0
    return total


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `directory` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }
