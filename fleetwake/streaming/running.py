"""Run a streaming query and await its termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetwake.sources.scratch import materialization_scope


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_root: str,
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its ID. Failed batches are replayed.

    The query resumes from its checkpoint under ``checkpoint_root``, processes all available data and stops.
    With a trigger ``interval`` such as ``"5 minutes"`` it keeps running. Intermediate tables are dropped after each batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialization_scope()(process_batch))
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{checkpoint_root}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
