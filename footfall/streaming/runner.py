"""Runner for ``foreachBatch`` queries that write micro-batches to persisted tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_id, batch_df)`` for each micro-batch.

    The query triggers every ``interval`` (such as "5 minutes"). Without one, it processes all available data
    and stops. The checkpoint is stored in ``state_dir/progress``. On restart, Spark replays the unfinished batch
    with the same ID. Table writes are idempotent per batch ID, so no data is lost or counted twice.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{state_dir}/progress").start()
