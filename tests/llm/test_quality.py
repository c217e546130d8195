import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tallyworks.llm import plans
from tallyworks.llm.quality_classifier import RuleEnsemble, describe_documents
from tallyworks.llm.quality_rules import QualityRules
from tests import by_hand
from tests.llm.made_up import (
    make_document_rows,
    create_documents_df,
    in_fold,
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
    words_of,
    write_corpus,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_sorted_rows


def compute_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write a corpus with prose (IDs 0-499) and low-quality text (IDs 500-599), labelling the even IDs in both ranges."""
    rng = random.Random(3)
    text_at_threshold = " ".join(["a b c d e"] * 2 + [f"w{i}" for i in range(40)])
    texts = [
        *(generate_prose(rng, 8) for _ in range(500)),
        *(generate_low_quality_text(rng) for _ in range(100)),
        text_at_threshold,
    ]
    rows = (
        make_document_rows([*texts, text_at_threshold[:-4]])
        + make_edge_case_documents()
    )
    labels = [(doc_id, int(doc_id < 500), 0) for doc_id in range(0, 600, 2)] + [
        (1, None, None),
        (None, 1, 0),
    ]
    return write_corpus(tmp_path_factory.mktemp("quality"), rows, labels), rows


def test_rules_match_brute_force_counts_and_filter_low_quality_text(spark, corpus):
    data_dir, rows = corpus
    results = plans.quality_verdicts(spark, data_dir).toArrow()
    assert_rows(
        results.drop_columns(["kept", "log_ratio"]),
        [(row[0], *compute_base_counts(row[1])) for row in rows],
    )
    for row in results.to_pylist():
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= -0.3)
        if row["doc_id"] in range(600):
            assert row["kept"] == (row["doc_id"] < 500)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw = ["good good", "bad!", "good bad"] * 50_000
    trusted = ["good good"] * 100_000
    rules = QualityRules.fit(
        *(create_df(spark, "text string", zip(texts)) for texts in (raw, trusted)),
        bucket_bits=12,
    )
    raw_counts = {
        "good": 150_000,
        "bad": 100_000,
        "good bad": 50_000,
        "bad at the end": 50_000,
    }
    ratios = [
        0.02 + 0.98 * (ngram == "good") * 0.5 / ((count + 1) / (600_000 + 4096))
        for ngram, count in raw_counts.items()
    ]
    scores_df = create_df(spark, "text string", [("good bad",), (None,)]).select(
        rules.log_ratio("text")
    )
    assert_rows(scores_df, [(sum(map(math.log, ratios)) / 4,), (0.0,)])


def test_falls_back_to_base_rules_without_trusted_text_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    filtered_df = QualityRules.fit(docs_df, docs_df.limit(0)).keep(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df) == [
        row
        for row in collect_sorted_rows(docs_df)
        if not compute_base_counts(row[1])[-1]
    ]


def test_ensemble_scores_all_rows_and_predicts_held_out_labels(spark, corpus):
    data_dir, rows = corpus
    scores_df = plans.quality_scores(spark, data_dir)
    assert "Python" not in get_physical_plan(scores_df)
    assert_rows(
        scores_df.select("doc_id", "held_out"),
        [(row[0], in_fold(row[0], 3, 1)) for row in rows],
    )
    for row in scores_df.collect():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.doc_id not in range(600) or row.predicted == (row.doc_id < 500)


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    labels = [
        (doc_id, int(doc_id < 500), 0) for doc_id in range(600) if in_fold(doc_id, 3, 1)
    ]
    scores_df = plans.quality_scores(
        spark, write_corpus(tmp_path, corpus[1][:600], labels)
    )
    assert_rows(scores_df.select("score").distinct(), [(0.5,)])


def test_feature_interaction_is_learned_as_a_few_sql_rules(spark):
    grid_df = spark.range(1600).selectExpr("id % 40 / 40 AS x", "(id DIV 40) / 40 AS y")
    labelled_df = grid_df.withColumn("label", expr("int(x > 0.51 AND y < 0.29)"))
    ensemble = RuleEnsemble.fit(labelled_df, ["x", "y"])
    assert (
        len(ensemble.weights) <= 12
        and len(max(ensemble.weights, key=ensemble.weights.get)) == 2
    )
    assert (
        labelled_df.filter(f"int({ensemble.log_odds_sql()} > 0) <> label").count() == 0
    )


def test_single_class_training_data_gives_constant_score(spark):
    features_df = describe_documents(
        create_documents_df(spark, make_document_rows(["a", "a b", None]))
    )
    scores_df = features_df.select(
        RuleEnsemble.fit(features_df.withColumn("label", lit(1))).probability()
    )
    assert_rows(scores_df, [(0.8,)] * 3)


def test_ensemble_meets_held_out_accuracy_on_medium_dataset(spark, medium_dir):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in by_hand.read_table_rows(medium_dir, "labels")
    }
    held_out = plans.quality_scores(spark, medium_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize("plan", [plans.quality_verdicts, plans.quality_scores])
def test_empty_table_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
