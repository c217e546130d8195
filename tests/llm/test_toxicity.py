"""Tests for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import plans
from tallyworks.llm.arrays import sizes_to_offsets, segment_ids
from tallyworks.llm.block_max import BlockMaxIndex, SparseVectors
from tallyworks.llm.toxicity import ABSTENTION, ToxicityModel
from tests.llm.made_up import (
    make_document_rows,
    create_documents_df,
    in_fold,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows, create_df

INSULTS = ("grubwit", "SNARK", "wockjaw", "quibhex")


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        sizes_to_offsets((matrix > 0).sum(axis=1)),
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels. Every sixth of the 900 generated documents has insults, some with unique suffixes."""
    rng = random.Random(14)

    def generate_text(doc_id: int) -> str:
        insults = [
            rng.choice(INSULTS) + rng.choice(["", "!", f"x{doc_id}"]) for _ in range(3)
        ]
        return " ".join(
            [
                generate_prose(rng, 2),
                *insults * (doc_id % 6 == 0),
                generate_prose(rng, 1),
            ]
        )

    labels = [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in range(800)]
    return make_document_rows(
        map(generate_text, range(900))
    ) + make_edge_case_documents(), [
        *labels,
        (8000, 1, 0),
        (9000, 1, 0),
        (801, 1, None),
    ]


@pytest.mark.parametrize("k", [1, 7, 900])
def test_index_returns_exact_top_k_with_stable_tie_breaking(k):
    rng = np.random.default_rng(k)
    doc_vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (700, 60)
    )
    nearest_ids, scores = BlockMaxIndex.build(to_sparse_vectors(doc_vectors)).nearest(
        to_sparse_vectors(queries), k
    )
    for actual_ids, actual_scores, dot_products in zip(
        nearest_ids, scores, queries @ doc_vectors.T
    ):
        expected_ids = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        assert actual_ids[actual_scores > 0].tolist() == expected_ids
        assert (
            actual_scores[: len(expected_ids)].tolist()
            == dot_products[expected_ids].tolist()
        )


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex.build(to_sparse_vectors(np.arange(1, 6401.0)[:, None]))
    calls = []
    score_blocks = BlockMaxIndex._score_blocks
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_blocks",
        lambda *args: calls.append(1) or score_blocks(*args),
    )
    assert (
        index.nearest(to_sparse_vectors(np.ones((1, 1))), 2)[0].tolist()
        == [[6399, 6398]]
        and len(calls) == 1
    )


def test_flags_held_out_toxic_documents_without_false_positives(
    spark, corpus, tmp_path
):
    scores = plans.toxicity_scores(spark, write_corpus(tmp_path, *corpus)).collect()
    assert sorted((row[:2] for row in scores), key=str) == sorted(
        ((row[0], in_fold(row[0], 5, 0)) for row in corpus[0]), key=str
    )
    for row in scores:
        is_toxic = row.doc_id in range(0, 900, 6)
        assert row.predicted == is_toxic and abs(row.score - is_toxic) < 0.2


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    held_out = [label for label in corpus[1] if in_fold(label[0], 5, 0)]
    scores_df = plans.toxicity_scores(
        spark, write_corpus(tmp_path, corpus[0][:900], held_out)
    )
    assert_rows(scores_df.select("predicted", "evidence").distinct(), [(0, "[]")])


def test_evidence_matches_cosine_knn_and_reproduces_vote(spark, corpus):
    rows = corpus[0][:900]
    docs_df = create_documents_df(spark, rows)
    model = ToxicityModel.fit(
        docs_df,
        create_df(spark, "doc_id int, quality int, label int", corpus[1][:600]),
        k=5,
    )
    terms, weights, offsets = model.terms.vectors(pa.array(row[1] for row in rows))
    vectors = np.zeros((len(rows), len(model.terms.hashes)))
    vectors[segment_ids(offsets), terms] = weights
    assert model.terms.idf == pytest.approx(
        1 + np.log(901 / (1 + (vectors > 0).sum(axis=0)))
    )
    similarities = vectors @ vectors[:600].T
    for doc_id, (_, vote, evidence) in docs_df.select(
        "doc_id", model.assess("text")
    ).collect():
        top_similarities = [
            similarity
            for similarity in sorted(similarities[doc_id])[::-1][:5]
            if similarity
        ]
        assert [neighbor.similarity for neighbor in evidence] == pytest.approx(
            top_similarities
        )
        assert [
            similarities[doc_id, neighbor.doc_id] for neighbor in evidence
        ] == pytest.approx(top_similarities)
        toxic_weight = sum(
            neighbor.label * neighbor.similarity**2 for neighbor in evidence
        )
        assert vote == pytest.approx(
            toxic_weight / (sum(np.square(top_similarities)) + ABSTENTION)
        )


def test_low_max_postings_drops_examples_but_preserves_vocabulary(spark, corpus):
    docs_df = create_documents_df(spark, corpus[0][:900])
    labels_df = create_df(spark, "doc_id int, quality int, label int", corpus[1])
    model = ToxicityModel.fit(docs_df, labels_df, max_postings=600)
    assert 0 < len(model.index.vectors) <= 600 and len(model.doc_ids) < 100
    assert np.diff(model.terms.vectors(pa.array(INSULTS)).offsets).all()


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert plans.toxicity_scores(spark, empty_dir).collect() == []
