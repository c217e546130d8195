import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.operators import clauses, topics
from tallyworks.operators.topic_blocks import (
    ALL_TERMS,
    MIXTURE_STEPS,
    TERM_PRIOR,
    TOPIC_PRIOR,
    DocumentBlock,
    pack_documents,
    get_topic_columns,
)
from tallyworks.operators.topics import Corpus, TopicModels, compare_topic_counts
from tallyworks.plans import airlines_sql
from tallyworks.plans import airlines as plans
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SUBJECTS = {"three subjects": "abc", "six subjects": "uvwxyz"}


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic clauses, each with terms from a single subject plus filler terms common to all clauses."""
    rng = random.Random(5)
    filler = [f"filler{i}" for i in range(clauses.N_COMMON_TERMS)]
    rows = [
        (
            group,
            i,
            i,
            0,
            [*filler, *(f"{subject}{rng.randrange(12)}" for _ in range(10))],
        )
        for group, subjects in SUBJECTS.items()
        for i, subject in enumerate(subjects * 200)
    ]
    rows.append(("only filler", 0, 0, 0, filler))
    return create_df(
        spark,
        "name string, label_id bigint, post_id bigint, clause_no int, terms array<string>",
        rows,
    )


def group_topic_lists(rows, group_col: str) -> dict[tuple, list]:
    rows_by_topic = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        rows_by_topic[row[group_col], row.topic].append(row)
    return rows_by_topic


def test_block_expected_counts_match_reference_formulas():
    documents = [["a", "b", "a"], ["c"], ["b", "c"]]
    model = {"a": [4.0, 0.0], "b": [1.0, 2.0], "c": [0.5, 3.0], ALL_TERMS: [9.0, 7.0]}
    expected = {term: np.zeros(2) for term in model}
    for terms in documents[:2]:
        likelihoods = [
            np.add(model[term], TERM_PRIOR) / np.add(model[ALL_TERMS], 5 * TERM_PRIOR)
            for term in terms
        ]
        mixture = np.ones(2)
        for _ in range(MIXTURE_STEPS):
            posteriors = [
                likelihood * mixture / likelihood.dot(mixture)
                for likelihood in likelihoods
            ]
            mixture = TOPIC_PRIOR + sum(posteriors)
        for term, posterior in zip(terms, posteriors):
            expected[term] += posterior
            expected[ALL_TERMS] += posterior

    rows = pa.table(
        {
            "id": [3, 1, 2],
            "terms": documents,
            "held_out": [False, False, True],
            "n_vocabulary": [5] * 3,
        }
    )
    counts = pa.table(
        {"term": list(model), **dict(zip(get_topic_columns(2), zip(*model.values())))}
    )
    actual = DocumentBlock(pa.table(pack_documents(rows, ["id"])), 2).expected_counts(
        counts
    )
    assert_rows(
        pa.table(actual),
        [(term, *topic_counts.tolist()) for term, topic_counts in expected.items()],
    )


def test_recovers_synthetic_subjects_as_topics(planted):
    models = TopicModels.fit(Corpus.of(planted, "name"))
    rows_by_topic = group_topic_lists(models.top_terms().collect(), "name")
    assert {name for name, _ in rows_by_topic} == set(SUBJECTS)
    subjects_by_topic = {
        topic: {row.term[0] for row in rows_by_topic["three subjects", topic]}
        for topic in range(3)
    }
    assert sorted(map(sorted, subjects_by_topic.values())) == [["a"], ["b"], ["c"]]
    for row in models.mixtures().filter("name = 'three subjects'").collect():
        assert subjects_by_topic[row.topic] == {"abc"[row.label_id % 3]}


@pytest.mark.usefixtures("everything_is_hot")
def test_model_is_independent_of_block_size_and_other_groups(planted, monkeypatch):
    single_group_terms = TopicModels.fit(
        Corpus.of(planted.filter("name = 'six subjects'"), "name"), iterations=3
    ).top_terms()
    monkeypatch.setattr(topics, "MIN_BLOCK_TERMS", 5000)
    corpus = Corpus.of(planted, "name")
    assert corpus.blocks.count() > 10
    all_group_terms = TopicModels.fit(corpus, iterations=3).top_terms()
    assert_rows(
        all_group_terms.filter("name = 'six subjects'"),
        collect_sorted_rows(single_group_terms),
    )


def test_counts_use_partial_aggregation_with_one_row_per_term(planted, monkeypatch):
    corpus = Corpus.of(planted, "name")
    monkeypatch.setattr(topics, "materialize", lambda df, _: df)
    counts = TopicModels.fit(corpus, iterations=2).counts
    assert "partial_sum" in get_physical_plan(
        counts
    ) and "Window" not in get_physical_plan(counts)
    assert counts.columns == ["name", "term", *get_topic_columns(3)]


def test_chosen_topic_count_tracks_subject_count(planted):
    scores = compare_topic_counts(planted, "name", sizes=(1, 3, 8))
    assert_rows(
        scores.filter("chosen").select("name", "n_topics"),
        [("three subjects", 3), ("six subjects", 8)],
    )
    for row in scores.filter("n_topics = 1").collect():
        assert row.perplexity == pytest.approx(12 * len(SUBJECTS[row.name]), rel=0.05)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_each_airline_has_distinct_topics_from_its_own_vocabulary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(Counter)
    for _, _, airline, _, text, _ in by_hand.read_table_rows(data_dir, "airline_posts"):
        if airline and text:
            counts[airline].update(by_hand.letter_terms(text.replace(",", " ")))
    vocabularies = {
        name: {term: n for _, term, n in by_hand.rank_by_count(terms)[20:]}
        for name, terms in counts.items()
    }

    rows_by_topic = group_topic_lists(
        plans.topics_for_every_airline(spark, data_dir).collect(), "airline"
    )
    assert set(rows_by_topic) == {
        (name, topic)
        for name, terms in vocabularies.items()
        if terms
        for topic in range(3)
    }
    assert len(
        {
            (name, *(row.term for row in rows))
            for (name, _), rows in rows_by_topic.items()
        }
    ) == len(rows_by_topic)
    for (name, _), rows in rows_by_topic.items():
        weights = [row.weight for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(vocabularies[name])) + 1)
        )
        assert len({row.term for row in rows} & set(vocabularies[name])) == len(rows)
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    for name in {name for name, _ in rows_by_topic if data == "medium_dir"}:
        top_terms = {
            row.term for topic in range(3) for row in rows_by_topic[name, topic]
        }
        assert fmean(map(vocabularies[name].get, top_terms)) > fmean(
            vocabularies[name].values()
        )


def test_best_and_worst_airline_topics_match_per_airline_topics(spark, odd_dir):
    best_worst_topics = plans.best_worst_airline_topics(spark, odd_dir)
    airline_scores = best_worst_topics.select(
        "side", "airline", "mean_score"
    ).distinct()
    assert_matches_sql(
        airline_scores,
        odd_dir,
        f"SELECT side, airline, mean_score FROM ({airlines_sql.BEST_AND_WORST})",
    )
    all_topics = plans.topics_for_every_airline(spark, odd_dir)
    assert_rows(
        best_worst_topics.select(all_topics.columns),
        collect_sorted_rows(all_topics.join(airline_scores, "airline", "left_semi")),
    )


def test_each_clause_with_vocabulary_terms_has_a_topic_mixture(spark, odd_dir):
    mixtures = plans.clause_topic_mixtures(spark, odd_dir)
    clause_sizes_sql = f"SELECT side, label_id, clause_no, sum(n)::INT FROM ({airlines_sql.CLAUSE_TERM_COUNTS}) GROUP BY ALL"
    assert_rows(
        mixtures.drop("mixture", "topic"),
        collect_sorted_rows(run_sql(odd_dir, clause_sizes_sql)),
    )
    rows = mixtures.collect()
    assert len({row.topic for row in rows}) == 3
    for row in rows:
        assert (
            len(row.mixture) == 3
            and sum(row.mixture) == pytest.approx(1)
            and min(row.mixture) > 0
        )
        assert row.mixture[row.topic] == max(row.mixture)


def test_chooses_lowest_perplexity_topic_count_per_airline(spark, odd_dir):
    rows = plans.choose_topic_count(spark, odd_dir).collect()
    for airline in {row.airline for row in rows}:
        airline_rows = [row for row in rows if row.airline == airline]
        assert sorted(row.n_topics for row in airline_rows) == list(topics.TOPIC_COUNTS)
        assert [row.perplexity for row in airline_rows if row.chosen] == [
            min(row.perplexity for row in airline_rows)
        ]


@pytest.mark.usefixtures("everything_is_hot")
def test_count_vectors_with_salted_terms(spark, odd_dir):
    assert_matches_sql(
        plans.clause_term_counts(spark, odd_dir),
        odd_dir,
        airlines_sql.CLAUSE_TERM_COUNTS,
    )
