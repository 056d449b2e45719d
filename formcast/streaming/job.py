"""Base classes for the streaming jobs.

No job sets a watermark: the source can correct matches of any age, so late data is never dropped.
Results do not depend on arrival order, micro-batch boundaries or replays after a failure.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formcast.schemas import LOG_BATCHES_SCHEMA
from formcast.sources.folder import Folder


class StreamJob(ABC):
    """A streaming job that checkpoints to a folder and resumes from it on restart."""

    input_schema = LOG_BATCHES_SCHEMA

    def __init__(self, folder: Folder):
        self._folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._resuming(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def follow(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start and return a query that processes new data every `interval` until stopped."""
        return self._resuming(stream_df).trigger(processingTime=interval).start()

    def _resuming(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._writer(stream_df).option(
            "checkpointLocation", (self._folder / "progress").path
        )


class TableJob(StreamJob):
    """A streaming job whose state is a published table, updated once per micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Must be idempotent, as a batch may be replayed after a restart."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )
