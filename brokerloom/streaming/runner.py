"""Base class for streaming queries whose sinks can detect replayed micro-batches."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brokerloom.sources.files import Journal
from brokerloom.sources.receipts import SERIES_MARK


class StreamJob(ABC):
    """A job that incrementally updates tables from one or more streams."""

    output_mode = "append"

    def start(
        self,
        streams: Sequence[DataFrame],
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint_dir``.

        With a ``trigger_interval``, such as ``"1 minute"``, the job keeps running. Without one, it processes
        all available data and then stops.
        """
        stream_df = self.combine(*streams)
        # Batch ids start from 0 in every checkpoint, so the load id also identifies the checkpoint.
        identity_journal = Journal(stream_df.sparkSession, f"{checkpoint_dir}/identity")
        if not identity_journal.entries():
            identity_journal.record({"name": f"stream-{uuid.uuid4().hex}"})
        load_id_prefix = identity_journal.entries()[0]["name"] + SERIES_MARK

        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(
                batch_df, f"{load_id_prefix}{batch_id}"
            )
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            outputMode=self.output_mode, checkpointLocation=f"{checkpoint_dir}/query"
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream that feeds ``process``. Jobs with multiple inputs must override this."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Write a micro-batch. After a failure, the batch is replayed with the same ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all data processed so far."""
