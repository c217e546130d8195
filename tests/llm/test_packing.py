import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import plans
from tallyworks.llm.__main__ import main
from tallyworks.llm.packing import assemble_sequences, assign_sequences, pack_balanced
from tallyworks.llm.tokenizing import tokenize_and_chunk
from tests.llm.made_up import (
    make_document_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows, create_df, collect_sorted_rows


def get_tokenizer_path(name: str = plans.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(
    rows: list[tuple], tokenizer_name: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        slices = (
            (start, token_ids[start : start + max_tokens])
            for start in range(0, len(token_ids), max_tokens)
        )
        chunks += [
            (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
            for start, chunk in slices
        ]
    return chunks


def count_tokens_per_sequence(assigned_chunks: list) -> dict[int, int]:
    token_counts = defaultdict(int)
    for chunk in sorted(
        assigned_chunks, key=lambda chunk: (chunk.offset, chunk.length)
    ):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    return token_counts


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(7)
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0 　\0'.!é🙂日1",
        "'s",
        "'ll",
        "the",
        "Ab",
        "<|endoftext|>",
        "<|",
        "“",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    rows = make_document_rows([*texts, None])
    assert_rows(
        tokenize_and_chunk(
            create_documents_df(spark, rows), get_tokenizer_path(name), 7, 1
        ),
        compute_expected_chunks(rows, name, 7),
    )


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(8)
    lengths = sorted(
        (rng.choice([64, 40, 33, rng.randint(1, 64)]) for _ in range(400)), reverse=True
    )
    costs = [length + length**2 / 16 for length in lengths]
    loads = [[0.0, sequence_id, 0] for sequence_id in range(-(-sum(lengths) // 64))]
    for length, cost, *assignment in zip(
        lengths, costs, *pack_balanced(lengths, costs, 64)
    ):
        if all(n_tokens + length > 64 for *_, n_tokens in loads):
            loads.append([0.0, len(loads), 0])
        min_load = min(load for load in loads if load[2] + length <= 64)
        assert assignment == min_load[1:]
        min_load[0] += cost
        min_load[2] += length


def test_chunks_cover_each_token_once_and_sequences_are_nearly_full(spark, tmp_path):
    rng = random.Random(9)
    rows = (
        make_document_rows(generate_prose(rng, rng.randint(1, 14)) for _ in range(400))
        + make_edge_case_documents()
    )
    assigned_df = plans.packed_pieces(spark, write_corpus(tmp_path, rows))
    chunks = compute_expected_chunks(rows, plans.TOKENIZER_FILE, 2048)
    expected = [
        (*span, zlib.crc32(token_bytes), doc_tokens)
        for *span, doc_tokens, token_bytes in chunks
    ]
    assert_rows(
        assigned_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expected,
    )
    token_counts = count_tokens_per_sequence(assigned_df.collect()).values()
    assert max(token_counts) <= 2048 and sum(token_counts) >= 0.98 * 2048 * len(
        token_counts
    )


def test_shards_balance_costs_regardless_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS start", "1 + int(pow(id % 97 / 97, 4) * 700) AS length"
    )
    assigned_df = assign_sequences(
        chunks_df, 2048, attention_cost=0.001, shard_pieces=2000
    )
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_sequences(chunks_df.repartition(5), 2048, 0.001, shard_pieces=2000)
    )
    costs = [row[1] for row in assigned_df.groupBy("sequence_id").sum("cost").collect()]
    assert max(costs) < 1.06 * min(costs)


@pytest.mark.usefixtures("everything_is_hot")
def test_hot_key_is_spread_across_shards_and_columns_are_preserved(spark):
    chunks_df = spark.range(3000, numPartitions=12).selectExpr(
        "bigint(NULL) AS doc_id",
        "0 AS start",
        "3 AS length",
        "'old' AS offset",
        "'x' AS row",
        "'y' AS shard",
    )
    assigned_chunks = assign_sequences(chunks_df, 10, shard_pieces=100).collect()
    assert sum(count_tokens_per_sequence(assigned_chunks).values()) == 9000 and {
        (row.row, row.shard) for row in assigned_chunks
    } == {("x", "y")}
    assert len({row.sequence_id >> 32 for row in assigned_chunks}) >= 6


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(
            create_df(
                spark,
                "doc_id int, start int, length int",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_assembled_sequences_preserve_chunk_order_and_are_padded(spark):
    chunks = [(7, 2, 1, [5, 6, 1]), (7, 0, 2, [9, 1]), (8, 0, 3, [4, 4, 4, 1])]
    rows = [
        (*assignment, len(token_ids), np.array(token_ids, "<u4").tobytes(), 1.0)
        for *assignment, token_ids in chunks
    ]
    assigned_df = create_df(
        spark,
        "sequence_id int, offset int, doc_id int, length int, ids binary, cost double",
        rows,
    )
    expected = [
        (7, [9, 1, 5, 6, 1, 0, 0, 0], [2, 1], [2, 3], 2.0),
        (8, [4, 4, 4, 1], [3], [4], 1.0),
    ]
    assert_rows(assemble_sequences(assigned_df, 8), expected)


def test_cli_writes_sequences_that_decode_to_original_texts(spark, tmp_path):
    rng = random.Random(23)
    rows = make_document_rows(generate_prose(rng) for _ in range(30))
    main(
        [
            "training_sequences",
            write_corpus(tmp_path, rows),
            str(tmp_path / "sequences"),
        ]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    decoded = []
    for sequence in spark.read.parquet(str(tmp_path / "sequences")).collect():
        chunks = np.split(sequence.input_ids, np.cumsum(sequence.lengths))
        decoded += [
            (doc_id, tokenizer.decode(token_ids[:-1].tolist()))
            for doc_id, token_ids in zip(sequence.doc_ids, chunks)
        ]
    assert sorted(decoded) == [row[:2] for row in rows]


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert plans.packed_pieces(spark, empty_dir).collect() == []
