"""Scratch storage and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_scratch_trackers: ContextVar[tuple[list[Folder], ...]] = ContextVar(
    "scratch_trackers", default=()
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on the cluster's shared storage, kept until the application ends.

    `spark.checkpoint.dir` is optional only in local mode.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = Folder(spark, root)
    for tracker in _scratch_trackers.get():
        tracker.append(folder)
    return folder.temporary_subfolder(f"orderloom-{label}")


@contextmanager
def tracked_scratch() -> Iterator[Callable[[], None]]:
    """Yield a cleanup function that deletes the scratch folders this thread creates in the block.

    Call it once the folders are no longer being read, which is usually after the block exits.
    """
    tracked_folders: list[Folder] = []

    def cleanup() -> None:
        for folder in tracked_folders:
            folder.discard_temporaries()

    token = _scratch_trackers.set((*_scratch_trackers.get(), tracked_folders))
    try:
        yield cleanup
    finally:
        _scratch_trackers.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to scratch storage and reading them back.

    Unlike a checkpoint, the written table has a known size and supports column pruning.
    """
    path = f"{scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    _persist_adaptively(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the block, so joins are planned with accurate size statistics."""
    with cached(rows):
        rows.count()
        yield rows


def _persist_adaptively(rows: DataFrame) -> None:
    """Persist with AQE skew handling and partition coalescing, unless the session disables them.

    By default Spark applies neither to the final stage of a cached plan.
    """
    conf = rows.sparkSession.conf
    if is_unset := conf.get(ADAPTIVE_CACHE_SETTING, None) is None:
        conf.set(ADAPTIVE_CACHE_SETTING, "true")
    try:
        rows.persist()
    finally:
        if is_unset:
            conf.unset(ADAPTIVE_CACHE_SETTING)
