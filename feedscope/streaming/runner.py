"""Helpers for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `sink`.

    The query triggers every `interval` (e.g. '5 minutes'). Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/{name}_checkpoint")
        .trigger(**trigger)
        .start()
    )
