"""Base class and helpers for streaming jobs: output location, checkpointing and the two trigger modes.

No job sets a watermark, because late data must never be dropped. State is kept in RocksDB or in a
persisted table, never on the heap.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.parallelism import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tallyworks.session import apply_missing_settings
from tallyworks.sources.filesystem import FileSystem
from tallyworks.sources.stored_table import LoadId
from tallyworks.workspace import cached, short_lived_scratch

BATCH_INTERVAL = "5 seconds"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, LoadId], object]

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``destination``.

    Restarting with the same destination resumes the job without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start a query that runs on a processing-time trigger until it is stopped."""
        return self._start(stream_df, processingTime=trigger_interval)

    def catch_up(self, stream_df: DataFrame) -> "StreamJob":
        """Process all available data, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self

    def _start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        fs = FileSystem(self.spark, self.destination)
        checkpoint_path = f"{self.destination}/checkpoint"
        marker_path = f"{self.destination}/_STREAM"
        has_run = fs.exists(marker_path)
        if has_run and not fs.exists(checkpoint_path):
            # Batch IDs would restart at 0, and the tables would skip the new batches as duplicates.
            raise FileNotFoundError(
                f"{checkpoint_path} is gone. Restore it, or start over in a new destination."
            )
        writer = self.writer(stream_df).option("checkpointLocation", checkpoint_path)
        with _query_start_lock, _use_state_store_defaults(stream_df.sparkSession):
            query = writer.trigger(**trigger_options).start()
        if not has_run:
            fs.publish_text(marker_path, query.id)
        return query


def for_each_batch(stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch of a stateless stream, passing a load ID for idempotent writes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(batch_df, LoadId("stream", batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


def for_each_change(stateful_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but for the new and updated rows of a stateful stream."""

    def materialize_and_process(batch_df: DataFrame, load_id: LoadId) -> None:
        # Force full evaluation: state is saved only for computed partitions, and tables skip replayed batches.
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, load_id)

    return for_each_batch(stateful_df, materialize_and_process).outputMode("update")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a starting query copies the session config."""
    applied_keys = apply_missing_settings(
        spark,
        {**STATE_SETTINGS, SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))},
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
