"""Start streaming queries that checkpoint to the same lake as their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlayers.sources.lake import Lake

# Writes a micro-batch, given its id, to a lake. After a failure it receives the same batch again.
BatchWriter = Callable[[DataFrame, int, Lake], None]


def start_stream_writer(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    lake: Lake,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch of `stream_df`.

    It triggers every `interval` (e.g. "5 minutes") or, if that is None, processes all available
    data and stops. The lake is opened in the query's own session, so that concurrent streams do
    not change each other's settings.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, Lake(batch.sparkSession, lake.root))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{lake.root}/streams/{name}"
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(queryName=checkpoint, checkpointLocation=checkpoint)
