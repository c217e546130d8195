"""Cost-balanced sequence packing: build nearly full sequences with roughly equal training cost.

With attention confined to each document, a piece of ``n`` tokens costs ``n`` in the dense layers and a multiple
of ``n * n`` in attention. Pieces are hash-partitioned into shards of bounded size. Within a shard, they are assigned
longest first to the lowest-cost sequence with enough capacity. Packing uses only lengths, not token ids.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import to_list_array, sizes_to_offsets
from tallyworks.llm.batches import Columns, arrow_struct_column, map_groups
from tallyworks.llm.documents import wrap_in_struct, materialize
from tallyworks.llm.tokenizing import TOKEN_ID_DTYPE
from tallyworks.operators.skew import HotKeys, lookup_join

# Per layer, a token costs about 24 * width^2 FLOPs in the dense matrices and 2 * width * n in causal attention.
ATTENTION_COST = 1 / (12 * 1024)
PLACEMENT_COLUMNS = ("sequence_id", "offset", "cost")


def assign_sequences(
    pieces: DataFrame,
    max_tokens: int,
    attention_cost: float = ATTENTION_COST,
    shard_pieces: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``cost`` to pieces with ``doc_id``, ``start`` and ``length``.

    A piece costs ``length + attention_cost * length ** 2``; the default suits a model of width 1024. Offsets are
    contiguous from 0. Ties are broken by lowest ``doc_id``, ``start`` and sequence. Duplicate rows are placed
    separately. Other columns pass through, but existing columns with the three output names are overwritten.
    A length that is null, negative or above ``max_tokens`` raises ``ValueError``. Empty input produces no sequences.
    """
    metadata_cols = [
        *map(col, ("doc_id", "start", "length")),
        monotonically_increasing_id().alias("piece"),
    ]
    rows = materialize(
        wrap_in_struct(pieces.drop(*PLACEMENT_COLUMNS), *metadata_cols), "pieces"
    )
    n_pieces, n_valid = rows.selectExpr(
        "count(*)", f"count_if(length BETWEEN 0 AND {max_tokens})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 0 and {max_tokens}."
        )
    is_hot_key = HotKeys.probe(rows, ["doc_id", "start"]).matches(["doc_id", "start"])
    shard_hash = xxhash64(lit(seed), "doc_id", "start", when(is_hot_key, col("piece")))
    shard = pmod(shard_hash, lit(max(math.ceil(n_pieces / shard_pieces), 1)))

    def pack_shard(group: pa.Table) -> Columns:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        group = group.sort_by(sort_keys, null_placement="at_start")
        lengths = group["length"].to_numpy().astype(np.int64)
        costs = lengths + attention_cost * lengths**2
        sequences, offsets = pack_balanced(lengths.tolist(), costs.tolist(), max_tokens)
        sequence_ids = (group["shard"][0].as_py() << 32) + np.array(sequences)
        return {
            "piece": group["piece"],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "cost": costs,
        }

    schema = "piece bigint, sequence_id bigint, offset bigint, cost double"
    layout = materialize(
        map_groups(
            rows.drop("row").withColumn("shard", shard), ["shard"], pack_shard, schema
        ),
        "layout",
    )
    return lookup_join(rows, layout, ["piece"]).select("row.*", *PLACEMENT_COLUMNS)


def pack_balanced(
    lengths: list[int], costs: list[float], max_tokens: int
) -> tuple[list[int], list[int]]:
    """Return the sequence and offset of each piece. Pieces must be sorted by descending length.

    Start with the minimum number of sequences that could hold all tokens, and add one only when a piece fits in none.
    """
    n_sequences = math.ceil(sum(lengths) / max_tokens)
    available_heap = [(0.0, sequence, 0) for sequence in range(n_sequences)]
    deferred_heap: list[tuple[int, int, float]] = []
    sequences, offsets = [], []
    for length, cost in zip(lengths, costs):
        while deferred_heap and deferred_heap[0][0] + length <= max_tokens:
            heapq.heappush(available_heap, heapq.heappop(deferred_heap)[::-1])
        if not available_heap:
            available_heap.append((0.0, n_sequences, 0))
            n_sequences += 1
        total_cost, sequence, used_tokens = heapq.heappop(available_heap)
        heapq.heappush(
            deferred_heap, (used_tokens + length, sequence, total_cost + cost)
        )
        sequences.append(sequence)
        offsets.append(used_tokens)
    return sequences, offsets


def assemble_sequences(
    assigned_pieces: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, input_ids, doc_ids, lengths, cost)`` from assigned pieces and their token ``ids``.

    ``input_ids`` is padded to ``max_tokens`` unless its length is a power of two. ``lengths`` gives the
    boundaries for the attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )

    def pad_sequences(packed: pa.Array) -> Columns:
        rows = [np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in packed.to_pylist()]
        sizes = [len(ids) if len(ids).bit_count() == 1 else max_tokens for ids in rows]
        padded = [
            np.pad(ids, (0, size - len(ids)), constant_values=pad_id)
            for ids, size in zip(rows, sizes)
        ]
        return {
            "input_ids": to_list_array(np.concatenate(padded), sizes_to_offsets(sizes))
        }

    return sequences.select(
        "sequence_id",
        arrow_struct_column(pad_sequences, "input_ids array<int>", concatenated_ids)[
            "input_ids"
        ].alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )
