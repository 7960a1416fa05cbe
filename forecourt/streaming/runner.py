"""Starting a foreachBatch stream and running it to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` as its sink.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the stream keeps running.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed its input."""
    query.awaitTermination()
