"""Shared helpers for incremental jobs: cross-batch deduplication and running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import union_all
from orderloom.sources.scratch import cached
from orderloom.sources.store import Snapshot, Transaction


@contextmanager
def first_arrivals(
    batch: DataFrame, stored: Snapshot, *seen_in: str
) -> Iterator[DataFrame]:
    """Yield the deduplicated batch, excluding rows whose `entry_id` is in any `seen_in` table.

    Streaming deduplication would keep every ID in executor state indefinitely and shuffle all
    duplicates of an entry to one task. Here duplicates are removed before the shuffle and the
    stored tables act as the state. Only the batch's ID range is read, so old files are skipped.
    """
    seen_id_dfs = [
        stored.read(name).select("entry_id") for name in seen_in if name in stored
    ]
    if not seen_id_dfs:
        yield batch.distinct()
        return
    with cached(batch):
        min_id, max_id = batch.agg(F.min("entry_id"), F.max("entry_id")).first()
        seen_ids = union_all(seen_id_dfs).filter(
            F.col("entry_id").between(min_id, max_id)
        )
        yield batch.distinct().join(seen_ids, "entry_id", "anti")


def add_to_totals(
    transaction: Transaction,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    delete_when: str = "false",
) -> None:
    """Add the non-key columns of `deltas` to the stored totals per key, preserving data types.

    Only the affected rows are read and upserted.
    """
    existing = transaction.read_matching(table, deltas, keys)
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in keys
    ]
    transaction.upsert(
        table, existing.unionByName(deltas).groupBy(*keys).agg(*sums), keys, delete_when
    )
