"""Ingest compressed text files from a stream of downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.jobs.ingestion import TextIngestion
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS
from tallyworks.streaming.base import StreamJob, for_each_batch


class CurrentFiles(StreamJob):
    """Maintains the latest valid version of each file, using the same tables as batch ingestion."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, destination)
        self.landing = TextIngestion(spark, destination, n_buckets)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.landing.land)

    def read(self) -> DataFrame:
        return self.landing.listing().select(
            "file_name", "download_id", "fetched_at", "n_bytes", "sha256"
        )
