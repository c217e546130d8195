import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import count_filter, language_model, plans, unigram_baseline
from tallyworks.llm.arrays import random_hashes
from tallyworks.llm.count_filter import CountFilter, Scale, read_counts
from tallyworks.llm.language_model import DOUBT, WEIGHT, LanguageModel
from tallyworks.llm.ngrams import Tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    ascii_lower,
    create_documents_df,
    in_fold,
    make_edge_case_documents,
    generate_prose,
    words_of,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows


def tokenize(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), "the end"]


def ngram_at(tokens: list[str], position: int, order: int) -> tuple:
    return order, *["the start", *tokens][max(position + 2 - order, 0) : position + 2]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(15)
    return make_document_rows(
        [*(generate_prose(rng) for _ in range(150)), *EDGE_CASE_TEXTS * 2]
    )


def test_unigram_baseline_is_exact_for_common_and_rare_tokens(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(unigram_baseline, "BROADCAST_TOKENS", 50)
    rows = rows + make_edge_case_documents()
    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not in_fold(doc_id, 10, 0)
        for token in tokenize(text)
    )
    n_tokens, expected = counts.total(), []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((n + 0.1) / (n_tokens + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                in_fold(doc_id, 10, 0),
                len(token_counts),
                sum(map(bool, token_counts)),
                n_tokens,
                base_score,
            )
        )
    scores = plans.language_model_scores(spark, write_corpus(tmp_path, rows)).toArrow()
    assert_rows(scores.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_oversized_filter_matches_smoothed_probabilities_of_quantized_counts(
    spark, rows
):
    tokenized_docs = [tokenize(text) for _, text, *_ in rows]
    scale = Scale.with_base(1.5)
    exact_counts = Counter(
        ngram_at(tokens, position, n)
        for tokens in tokenized_docs[::2]
        for position in range(len(tokens))
        for n in (1, 2, 3)
    )
    quantized_counts = Counter(
        dict(
            zip(
                exact_counts,
                scale.counts(scale.levels(np.array(list(exact_counts.values())))),
            )
        )
    )
    unigram_total = (
        sum(n + 0.1 for ngram, n in exact_counts.items() if ngram[0] == 1) + 0.1
    )

    def log10_probability(tokens: list[str], position: int) -> float:
        probability = (
            quantized_counts[ngram_at(tokens, position, 1)] + 0.1
        ) / unigram_total
        for order in (2, 3):
            context_count = (
                quantized_counts[ngram_at(tokens, position - 1, order - 1)]
                if position
                else len(tokenized_docs[::2])
            )
            ngram_count = min(
                quantized_counts[ngram_at(tokens, position, order)], context_count
            )
            probability = (
                WEIGHT * ngram_count
                + ((1 - WEIGHT) * context_count + DOUBT) * probability
            ) / (context_count + DOUBT)
        return math.log10(probability)

    model = LanguageModel.fit(
        create_documents_df(spark, rows[::2]), order=3, base=1.5, bits_per_entry=400
    )
    expected = [
        (
            doc_id,
            sum(log10_probability(tokens, position) for position in range(len(tokens))),
        )
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    assert_rows(
        model.score(create_documents_df(spark, rows)).select("doc_id", "score"),
        expected,
    )


def test_count_filter_never_underestimates_and_rarely_overestimates(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(count_filter, "GRAMS_PER_SHARD", 5000)
    ngrams = np.concatenate(Tokens.of(pa.array(row[1] for row in rows)).ngrams(2))
    ngram_filter = CountFilter.build(
        create_documents_df(spark, rows), 2, len(ngrams) // 2, base=2, bits_per_entry=10
    )
    loaded_filter = ngram_filter.load()
    scale = ngram_filter.scale
    unique_ngrams, exact_counts = np.unique(ngrams, return_counts=True)
    errors = read_counts(loaded_filter, scale, unique_ngrams) - scale.counts(
        scale.levels(exact_counts)
    )
    assert (
        ngram_filter.n_shards > 3 and errors.min() == 0 and np.mean(errors > 0) < 0.02
    )
    assert (
        np.mean(read_counts(loaded_filter, scale, random_hashes(50_000, 9)) > 0) < 0.02
    )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("n_learned", [0, 60])
def test_scores_match_with_and_without_filter_broadcast(
    spark, rows, monkeypatch, n_learned
):
    monkeypatch.setattr(count_filter, "GRAMS_PER_SHARD", 3000)
    monkeypatch.setattr(count_filter, "GRAMS_PER_VISIT", 10_000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    model = LanguageModel.fit(create_documents_df(spark, rows[:n_learned]))
    docs = create_documents_df(spark, rows + rows[:1] * n_learned)
    assert_rows(
        model.score(docs, broadcast_bytes=-1), collect_sorted_rows(model.score(docs))
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        plans.language_model_scores(spark, medium_dir).filter("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert_rows(
        model.score(create_documents_df(spark, make_document_rows(["a b", None]))),
        [(0, 0.0, 3, 0, 0.0), (1, 0.0, 1, 0, 0.0)],
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
