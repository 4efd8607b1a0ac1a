"""Run a stream as idempotent micro-batch updates to stored tables.

Rows can arrive months late and must not be dropped, so a watermark could never evict state. State
is kept in stored tables instead of executor memory. Every update is idempotent, so Spark can
safely replay a batch after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sinks.store import Store


def start_updates(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger interval such as ``every="1 minute"`` the query keeps running. Without one it stops after
    processing all available data.
    """

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}").start()
