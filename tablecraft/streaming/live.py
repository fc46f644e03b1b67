"""Base class for live tables: one checkpointed streaming query with exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecraft.sources.incremental import IncrementalTable
from tablecraft.sources.tables import Source


class LiveTable(ABC):
    """A materialized table under ``path`` that consumes one stream for each of its ``sources``.

    Each micro-batch of ``changes`` is appended to ``sink``, and ``refresh`` then updates any
    derived tables. The query's checkpoint is also stored under ``path``, so a restarted query
    resumes where it stopped. Spark replays the incomplete batch with the same batch number, and
    the tables skip batches that they have already committed.
    """

    sources: tuple[Source, ...]
    output_mode = "append"

    def __init__(self, path: str, sink: IncrementalTable) -> None:
        self._path = path
        self._received = sink

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream of changes to write."""

    def refresh(self, batch_no: int) -> None:
        """Update any derived tables with the batch that was just received."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self._received.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the query processes all available data and stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .foreachBatch(self._store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch number 0 is reserved for the initial load.
        batch_no = batch_id + 1
        if self._received.has_batch(batch_no):
            # A replayed batch must still be evaluated for the query's state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._received.append(batch_df, batch_no)
        self.refresh(batch_no)
