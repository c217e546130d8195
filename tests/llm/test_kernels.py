"""Tests for helpers shared by several operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import graph
from tallyworks.llm.arrays import label_components
from tallyworks.llm.documents import bounded_sample
from tallyworks.llm.texts import Texts
from tests.llm.made_up import find_connected_components, words_of
from tests.support import assert_rows, create_df, collect_sorted_rows

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@deterministic_settings
@given(
    st.lists(
        st.none() | st.text("aaab\0é🙂 \n\x0b\xa0", max_size=60), min_size=2, max_size=6
    )
)
def test_tokenization_matches_reference_and_hashes_identify_words(strings):
    texts = Texts.of(pa.array(strings, pa.string())[1:])
    words = texts.words()
    tokens = [
        texts.raw[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [*map(words_of, strings[1:])]
    assert len({*zip(tokens, words.hashes)}) == len({*tokens}) == len({*words.hashes})


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_components_are_labeled_with_minimum_node_id(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert label_components(20, src, dst).tolist() == [
        min(component)
        for component in find_connected_components(range(20), edges).values()
    ]


@pytest.mark.usefixtures("everything_is_hot")
def test_connected_components_merges_chains_and_stars_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(graph, "CONTRACTED_BYTES", 1)
    monkeypatch.setattr("tallyworks.llm.batches.SLICE_BYTES", 2000)
    rng = random.Random(2)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(700)]
    edges = [
        *zip(ids[:200], ids[1:200]),
        *((ids[200], leaf) for leaf in ids[201:600]),
        *zip(ids[600::2], ids[601::2]),
    ]
    rng.shuffle(edges)
    result = graph.connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, *edges[:9], (ids[0], ids[0])])
    )
    assert_rows(
        result,
        [
            (node, min(component))
            for node, component in find_connected_components(ids, edges).items()
        ],
    )


def test_bounded_sample_is_full_size_distinct_and_independent_of_partitioning(spark):
    df = spark.range(60_000).selectExpr("least(id, 5000) AS id")
    sample = collect_sorted_rows(bounded_sample(df, 300, seed=1))
    assert len({*sample}) == len(sample) == 300 and sample == collect_sorted_rows(
        bounded_sample(df.repartition(3), 300, seed=1)
    )
    assert bounded_sample(df, 6000, seed=1).count() == 5001
