"""Build baskets from a stream of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import baskets
from tallyworks.sources.stored_table import LoadId, KeyedTable, partition_by_hash
from tallyworks.streaming.base import StreamJob, for_each_batch


class CurrentBaskets(StreamJob):
    """Maintains one basket per order. Late-arriving order lines are merged into the existing basket."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        products: DataFrame,
        n_buckets: int = 1024,
    ):
        super().__init__(spark, destination)
        self._products = products
        schema = "order_id bigint, items array<string>, n_lines bigint"
        # Nearby order IDs share a bucket, so a batch of recent orders rewrites few partitions.
        partitioning = partition_by_hash("order_id >> 20", n_buckets=n_buckets)
        self.baskets = KeyedTable(
            spark, f"{destination}/baskets", schema, baskets.unite_baskets, partitioning
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select("order_id", "product_id"), self._update)

    def read(self) -> DataFrame:
        return self.baskets.read().withColumnRenamed("items", "names")

    def _update(self, order_lines_df: DataFrame, load_id: LoadId) -> None:
        self.baskets.merge(
            baskets.build_baskets(
                baskets.get_order_items(order_lines_df, self._products)
            ),
            load_id,
        )
