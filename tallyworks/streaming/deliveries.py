"""Deduplicate redelivered posts in a stream."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, however late duplicates arrive. Only the IDs are kept in state.

    Spark's stateful deduplication sends all duplicates of a post to one task, so rows are first deduplicated
    within each Arrow batch to keep bursts of redeliveries out of the shuffle. Only the IDs are passed to
    Python; the other columns stay in the JVM.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return posts_df.filter(is_first_udf("post_id")).dropDuplicates(["post_id"])
