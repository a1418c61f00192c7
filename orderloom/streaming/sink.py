"""An idempotent `foreachBatch` sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.store import Store, Transaction


def start_job(
    job_name: str,
    stream: DataFrame,
    target: Store,
    apply_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job that applies each micro-batch of `stream` in its own transaction.

    The batch ID is committed with the tables. If the job crashes between that commit and Spark's
    checkpoint commit, the replayed batch is detected and not applied again. The checkpoint is kept
    inside the store, so the two stay in sync. Use a separate store for each running job.

    With a trigger `interval` such as "1 minute", the job runs until stopped. Without one, it
    processes all available data and terminates.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        transaction = target.begin()
        last_batch_ids = transaction.notes.setdefault("batches", {})
        if batch_id <= last_batch_ids.get(job_name, -1):
            # Stateful operators save their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(transaction, batch)
        last_batch_ids[job_name] = batch_id
        transaction.commit()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{target.folder.path}/checkpoints/{job_name}")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
