"""A streaming query wrapper and skew-resistant stream deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jointstats.sources.dataset import Dataset


@dataclass(frozen=True)
class Stream:
    """A configured streaming query paired with a function that reads its output.

    The checkpoint is stored next to the output, so a stream on the same dataset resumes from it.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    @classmethod
    def appending(cls, df: DataFrame, dataset: Dataset) -> Stream:
        """Create a stream that appends each row to a Parquet table exactly once."""
        path = (dataset.folder / "rows").path
        writer = (
            _checkpointed_writer(df, dataset).format("parquet").option("path", path)
        )
        return cls(writer, lambda: dataset.spark.read.schema(df.schema).parquet(path))

    @classmethod
    def updating(
        cls,
        df: DataFrame,
        dataset: Dataset,
        write_batch: Callable[[DataFrame, int], None],
        read_result: Callable[[], DataFrame],
    ) -> Stream:
        """Create an update-mode stream that passes each micro-batch and its ID to `write_batch`.

        The last batch may be replayed after a restart, so `write_batch` must be idempotent.
        """
        return cls(
            _checkpointed_writer(df, dataset)
            .outputMode("update")
            .foreachBatch(write_batch),
            read_result,
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger; it runs until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` shuffles every duplicate to the single task that holds the row's state, whereas
    an aggregation combines duplicates before the shuffle. Update mode emits every row a batch
    touched. Since `current_timestamp` is the batch's logged timestamp, a row is new when its
    minimum and maximum timestamps are equal.
    """
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(*df.columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).where("_is_new").drop("_is_new")


def _checkpointed_writer(df: DataFrame, dataset: Dataset) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", (dataset.folder / "checkpoint").path
    )
