"""Join strategies for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and it
detects skew by input size. It misses joins against a freshly computed aggregate and joins whose *output* explodes.
:class:`HotKeys` handles the first case and :func:`tiled_join` the second.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.workspace import materialize

HOT_FROM_ROWS = 20_000
MAX_HOT_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 20
TILE_SIDE = 500
BROADCAST_CELLS = 2_000_000
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, each of which is split into ``n_salts`` salt buckets for joins.

    Other keys are joined as usual. The choice of hot keys affects partition balance but never the result.
    """

    hashes: tuple[int, ...]
    n_salts: int

    @classmethod
    def find(cls, counts: DataFrame, keys: Sequence[str], n_rows: Column) -> "HotKeys":
        """Find the hot keys in a table with one row per key, where ``n_rows`` is the key's row count."""
        top_keys = (
            counts.filter(n_rows >= HOT_FROM_ROWS)
            .orderBy(n_rows.desc())
            .limit(MAX_HOT_KEYS)
        )
        hashes = tuple(row[0] for row in top_keys.select(xxhash64(*keys)).collect())
        return cls(hashes, 4 * get_shuffle_partitions(counts.sparkSession))

    @classmethod
    def probe(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of ``df`` from a small sample to keep the shuffle cheap."""
        fraction = min(SAMPLED_ROWS_PER_HOT_KEY / HOT_FROM_ROWS, 1.0)
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        return cls.find(counts, keys, col("count") / fraction)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose ``keys`` are hot."""
        quoted_keys = ", ".join(f"`{key}`" for key in keys)
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return expr(f"xxhash64({quoted_keys}) IN ({hashes})") if self else lit(False)

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with one row per key. ``how`` must be ``inner`` or a left join type."""
        return self.join_scattered(self.scatter(df, keys), lookup, keys, how)

    def scatter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt the rows of each hot key by hashing their content and source partition ID.

        Both are stable across task retries. Exact duplicates from the same partition get the same salt.
        """
        if not self:
            return df
        hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
        row_hash = xxhash64(spark_partition_id(), *hashable_columns)
        return df.withColumn(
            SALT_COLUMN, pmod(row_hash, self._pieces(keys)).cast("int")
        )

    def join_scattered(
        self,
        salted: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like :meth:`join`, for rows that are salted once with :meth:`scatter` and reused across joins."""
        if any(dict(salted.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
            raise TypeError(
                f"The keys {list(keys)} must have the same types on both sides, or they hash apart."
            )
        if not self:
            return salted.join(lookup, list(keys), how)
        replicated = lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._pieces(keys) - 1))
        )
        return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)

    def _pieces(self, keys: Sequence[str]) -> Column:
        return when(self.matches(keys), self.n_salts).otherwise(1)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the hot keys found in an initial pass over ``df``."""
    return HotKeys.probe(df, keys).join(df, lookup, keys, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized numeric lookup table: broadcast it if a count shows it is small, otherwise salt."""
    if lookup.count() * len(lookup.columns) <= BROADCAST_CELLS:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, sizes: DataFrame
) -> DataFrame:
    """Run a many-to-many join that splits the output of each large key into tiles of bounded size.

    ``sizes`` has one row per ``key`` with approximate row counts ``n_left`` and ``n_right``. Each row is
    hashed to one bucket on its own side and replicated to every bucket on the other, so each pair of rows
    is joined in exactly one tile.
    """
    bucket_counts = sizes.filter(greatest("n_left", "n_right") > TILE_SIDE).select(
        key,
        ceil(col("n_left") / TILE_SIDE).alias("_left_bands"),
        ceil(col("n_right") / TILE_SIDE).alias("_right_bands"),
    )
    bucket_counts = materialize(bucket_counts, "tiles")
    join_keys = [key, "_left", "_right"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_buckets, n_replicas = (
            greatest(col(f"{side}_bands"), lit(1)) for side in (this_side, other_side)
        )
        tiled = df.join(bucket_counts, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_buckets).alias(this_side),
            explode(sequence(lit(0), n_replicas - 1)).alias(other_side),
        )
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), join_keys
    )
    return joined.drop("_left", "_right")
