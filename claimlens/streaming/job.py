"""Base class for streaming jobs, with checkpointing, stored results and exactly-once batches.

Claims arrive up to a year late and must still be included, so no job uses an event-time watermark.
State therefore grows with the feed, and is kept in RocksDB rather than on the executors' heaps.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimlens import schema as S
from claimlens.scratch import scratch_scope
from claimlens.session import temporary_settings
from claimlens.sources.batches import BatchTable

# State store defaults, applied unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains a result in ``folder`` and resumes from its checkpoint.

    Message IDs are retained indefinitely for deduplication. If the redelivery window is known, set
    ``remember_for`` to a duration like "90 days" before the first start to bound the state size.
    """

    input_schema: StructType = S.FEED_SCHEMA
    output_mode = "append"
    remember_for: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``store``."""
        return stream

    def first_deliveries(self, feed: DataFrame) -> DataFrame:
        """Deduplicate the feed by message ID.

        A streaming ``dropDuplicates`` shuffles every row, so each Arrow batch is deduplicated
        before the shuffle. Otherwise a producer stuck in a retry loop would overload a single task.
        """
        locally_deduped = feed.mapInArrow(_deduplicate_within_batches, feed.schema)
        if self.remember_for is None:
            return locally_deduped.dropDuplicates([S.FEED_ID])
        # The watermark uses processing time, so no message is ever dropped as late.
        return (
            locally_deduped.withColumn("_seen", current_timestamp())
            .withWatermark("_seen", self.remember_for)
            .dropDuplicatesWithinWatermark([S.FEED_ID])
            .drop("_seen")
        )

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. A batch may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def read_stream(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the Parquet files that land at ``path``, using the declared schema."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.spark.readStream.schema(self.input_schema)
            .options(**options)
            .parquet(path)
        )

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process all available data and stop, or trigger every ``interval`` (e.g. "1 minute").

        The number of state ``partitions`` is fixed on first start, and defaults to the session's.
        """
        writer = (
            self.changes(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._store_in_scope)
        )
        with _start_lock:
            session = stream.sparkSession
            settings = {
                k: v for k, v in STATE_SETTINGS.items() if not session.conf.get(k, None)
            }
            if partitions:
                settings["spark.sql.shuffle.partitions"] = str(partitions)
            with temporary_settings(session, settings):
                return writer.start()

    def _store_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch[S.FEED_ID].to_numpy(), return_index=True)[1])


def append_stateful(table: BatchTable, batch_id: int, batch_df: DataFrame) -> DataFrame:
    """Append a stateful batch. Even a replayed batch must be consumed for its state to commit."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    return table.append(batch_id, batch_df)
