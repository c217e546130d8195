"""Build the route graph from a stream of flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import routes
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    AppendLog,
    LoadId,
    KeyedTable,
    partition_by_hash,
)
from tallyworks.streaming.base import StreamJob, for_each_change


class CityDegrees(StreamJob):
    """Appends each edge when it is first seen and updates the in- and out-degrees of its cities.

    An edge is new if all its flights so far arrived in one micro-batch. Detecting this by aggregation instead
    of stateful deduplication lets Spark partially aggregate a busy route's flights before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, destination)
        self.edges = AppendLog(
            spark, f"{destination}/edges", f"{routes.EDGE_SCHEMA}, first_seen timestamp"
        )
        schema = "city string, in_degree bigint, out_degree bigint"
        partitioning = partition_by_hash("city", n_buckets=n_buckets)
        self.degrees = KeyedTable(
            spark, f"{destination}/degrees", schema, routes.add_degrees, partitioning
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch start time. It is checkpointed, so a replay gets the same value.
        legs = routes.get_flight_legs(stream).withColumn("seen", current_timestamp())
        edges = legs.groupBy(*routes.EDGE_COLUMNS).agg(
            F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
        )
        return for_each_change(edges.filter("first_seen = last_seen"), self._add)

    def read(self) -> DataFrame:
        return self.degrees.read()

    def _add(self, new_edges: DataFrame, load_id: LoadId) -> None:
        self.edges.append(new_edges, load_id)
        self.degrees.merge(routes.degrees(new_edges), load_id)
