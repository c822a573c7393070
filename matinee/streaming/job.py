"""Base class for streaming jobs, providing checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.sources import files
from matinee.sources.versions import VersionedFolder


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``.

    On restart, Spark replays the unfinished micro-batch with the same batch id, and tables skip batches they have
    already applied. Batch ids reset if the checkpoint is lost, so the job then fails to start rather than skip new
    rows as already processed. No job sets a watermark, because late data must still be included.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._owner = VersionedFolder(spark, f"{output}/query")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute' or, by default, an available-now trigger."""
        owner_query_ids = [version.batch for version in self._owner.versions()]
        if owner_query_ids and self._query_id() not in owner_query_ids:
            raise ValueError(
                f"The tables at {self.output} do not belong to its checkpoint; restore it or start anew"
            )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_numbered)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query itself, including stateful ones."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._owner.versions():
            with self._owner.publish(self._query_id()):
                pass
        self.apply(batch_df, f"stream-{batch_id}")

    def _query_id(self) -> str | None:
        """Return the query id from the checkpoint metadata, or None if there is no checkpoint."""
        path = f"{self.output}/progress/metadata"
        return (
            files.read_json(self.spark, path)["id"]
            if files.exists(self.spark, path)
            else None
        )
