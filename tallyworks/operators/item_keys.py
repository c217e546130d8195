"""Compact surrogate keys for item names, which are expensive to shuffle, store and compare."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallyworks.operators.baskets import collect_distinct_items
from tallyworks.operators.itemsets import Itemsets
from tallyworks.workspace import materialize


@dataclass(frozen=True)
class ItemKeys:
    """Maps each ``item`` in ``names`` to a unique key.

    The key is a hash of the name, so encoding order lines needs no join or broadcast lookup table. If any two
    hashes collide, the names themselves are used as keys. This fallback affects performance but not results.
    """

    names: DataFrame
    hashed: bool

    @classmethod
    def find(cls, catalogue: DataFrame, name_col: str) -> "ItemKeys":
        """Build keys for all item names in the catalogue's ``name_col``."""
        names = materialize(
            catalogue.select(col(name_col).alias("item")).dropna().distinct(),
            "item-names",
        )
        collisions = names.groupBy(xxhash64("item")).count().filter("count > 1")
        return cls(names, hashed=collisions.isEmpty())

    def of(self, name: Column) -> Column:
        """Return the key for an item name in the catalogue."""
        return xxhash64(name) if self.hashed else name

    def encode(self, order_items: DataFrame) -> DataFrame:
        """Replace each ``item`` with its key. Every item must be a name in the catalogue."""
        return order_items.withColumn("item", self.of(col("item")))

    def decode(self, itemsets: Itemsets) -> Itemsets:
        """Map the keys in frequent itemsets back to sorted item names. The materialized baskets stay encoded."""
        exploded = itemsets.frequent.selectExpr(
            "items AS keys", "freq", "explode(items) AS key"
        )
        decoded = exploded.join(
            self.names.withColumn("key", self.of(col("item"))), "key"
        )
        frequent = (
            decoded.groupBy("keys", "freq")
            .agg(collect_distinct_items())
            .select("items", "freq")
        )
        return replace(itemsets, frequent=materialize(frequent, "named-itemsets"))
