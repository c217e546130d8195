import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import collect_set, corr, count, spark_partition_id

from tallyworks.functions.sentiment import LABELS
from tallyworks.operators import classifiers, features, feed
from tallyworks.operators.labelled_posts import assign_splits
from tallyworks.operators.metrics import compute_metrics
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.plans import classification_sql, feed_sql
from tallyworks.plans import classification as plans
from tallyworks.plans import feed as feed_plans
from tallyworks.sources.dataset import read_table
from tests import by_hand
from tests.odd_rows import make_edge_case_tables, write_dataset
from tests.support import (
    assert_rows,
    create_df,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    utc,
)

EXAMPLES_SCHEMA = "label string, fold int, buckets array<string>"
UNAMBIGUOUS_SENTENCES = {
    "What a good trip!": 5,
    "A bad trip again.": 0,
    "Just a usual trip?": 3,
}


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case dataset plus synthetic posts whose label is determined by a single word."""
    tables = make_edge_case_tables()
    for row_id, (label, word) in enumerate(
        list(zip(LABELS, ("bad", "usual", "good"))) * 400, start=2000
    ):
        tables["airline_posts"].append(
            (row_id, row_id, "Zed", label, f"A {word}  trip, no. {row_id % 50}!", None)
        )
    tables["live_posts"].append(
        (-1, 1, utc(2024, 3, 4), utc(2024, 3, 4), "en", " ".join(UNAMBIGUOUS_SENTENCES))
    )
    return write_dataset(tmp_path_factory.mktemp("learnable"), tables)


def read_labelled_texts(data_dir: str) -> dict[int, str]:
    rows = by_hand.read_table_rows(data_dir, "airline_posts")
    return {
        label_id: text
        for label_id, _, _, label, text, _ in rows
        if text and label in LABELS
    }


def accuracy_gain_over_baseline(predictions) -> float:
    test_rows = [row for row in predictions if row.split == "test"]
    majority_class_count = max(Counter(row.label for row in test_rows).values())
    return (
        sum(row.label == row.prediction for row in test_rows) - majority_class_count
    ) / len(test_rows)


def test_splits_have_expected_proportions_and_depend_only_on_post_id(spark):
    n_posts = 60_000
    posts = spark.range(0, 15 * n_posts, 15).toDF("post_id")
    split_counts = Counter(
        (row.split, row.fold) for row in assign_splits(posts).collect()
    )
    n_test = split_counts.pop(("test", None))
    assert n_test / n_posts == pytest.approx(0.2, abs=2 / math.sqrt(n_posts))
    assert sorted(split_counts) == [("train", 0), ("train", 1), ("train", 2)]
    for fold_size in split_counts.values():
        assert fold_size / split_counts.total() == pytest.approx(
            1 / 3, abs=2 / math.sqrt(split_counts.total())
        )
    subset = posts.filter("post_id < 999")
    assert (
        assign_splits(subset.union(subset).repartition(5))
        .subtract(assign_splits(posts))
        .isEmpty()
    )


def test_every_valid_row_is_assigned_a_split(spark, odd_dir):
    assert sorted(
        row.label_id for row in plans.split_train_test(spark, odd_dir).collect()
    ) == sorted(read_labelled_texts(odd_dir))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_feature_hashing_preserves_terms_and_distributes_them_evenly(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    hashed = plans.hashed_term_frequencies(spark, data_dir)
    expected = run_sql(
        data_dir, f"SELECT label_id, term, tf FROM ({classification_sql.POST_TF_IDF})"
    )
    assert_rows(
        hashed.select("label_id", "term", "term_count"), collect_sorted_rows(expected)
    )
    terms, buckets = zip(*hashed.select("term", "bucket").distinct().collect())
    n_buckets = features.HASH_BUCKETS
    assert (
        len(terms) == len(set(terms)) and 0 <= min(buckets) and max(buckets) < n_buckets
    )
    assert len(set(buckets)) >= 0.9 * n_buckets * (
        1 - math.exp(-len(terms) / n_buckets)
    )


def test_colliding_term_frequencies_are_summed(spark, monkeypatch):
    monkeypatch.setattr(features, "HASH_BUCKETS", 1)
    counts = create_df(
        spark,
        "label_id bigint, term string, tf int",
        [(1, "a", 2), (1, "", 3), (2, "a", 1)],
    )
    assert_rows(
        features.hash_frequencies(counts),
        [(1, "a", 2, 0, 5), (1, "", 3, 0, 5), (2, "a", 1, 0, 1)],
    )


def test_metrics_match_mllib(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (1, 3)]
    predictions = create_df(spark, "label double, prediction double", pairs)
    metric_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions)
        for name in metric_names
    ]
    assert_rows(compute_metrics(predictions), [(*expected, len(pairs))])
    assert_rows(compute_metrics(predictions.limit(0)), [])


@pytest.mark.parametrize(
    ("plan", "lead"),
    [
        (plans.logistic_sentiment_predictions, 0.15),
        (plans.tf_idf_logistic_predictions, 0.15),
        (plans.tree_sentiment_predictions, 0.05),
    ],
)
@pytest.mark.parametrize("data", ["medium_dir", "learnable_dir"])
def test_models_beat_majority_class_baseline_on_test_set(
    spark, request, data, plan, lead
):
    data_dir = request.getfixturevalue(data)
    result = plan(spark, data_dir)
    predictions = result.collect()
    texts = read_labelled_texts(data_dir)
    assert sorted(row.label_id for row in predictions) == sorted(texts)
    assert accuracy_gain_over_baseline(predictions) >= lead
    assert len({(texts[row.label_id], row.prediction) for row in predictions}) == len(
        set(texts.values())
    )
    if "probability" in result.columns:
        assert all(1 / 3 <= row.probability <= 1 for row in predictions)
    if "leaf" in result.columns:
        label_counts = defaultdict(Counter)
        for row in predictions:
            label_counts[row.leaf][row.label] += row.split == "train"
        assert len(label_counts) <= 16
        assert all(
            label_counts[row.leaf][row.prediction]
            == max(label_counts[row.leaf].values())
            for row in predictions
        )


@pytest.mark.parametrize(
    "plan",
    [
        plans.logistic_sentiment_predictions,
        plans.tf_idf_logistic_predictions,
        plans.tree_sentiment_predictions,
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, odd_dir, tmp_path, plan):
    before = plan(spark, odd_dir)
    test_ids = {row.label_id for row in before.filter("split = 'test'").collect()}
    tables = make_edge_case_tables()
    tables["airline_posts"] = [
        (
            (*row[:3], "positive", "bad delay seata crewb", row[5])
            if row[0] in test_ids
            else row
        )
        for row in tables["airline_posts"]
    ]
    after = plan(spark, write_dataset(tmp_path, tables))
    assert test_ids
    assert_rows(
        after.filter("split = 'train'"),
        collect_sorted_rows(before.filter("split = 'train'")),
    )


def test_report_tunes_on_training_rows_only(spark, odd_dir, monkeypatch):
    recorded_counts = []

    def fake_tune(training, grid):
        recorded_counts.append(collect_sorted_rows(training.groupBy("split").count()))
        return grid[0], classifiers.fit(training, grid[0])

    monkeypatch.setattr(classifiers, "tune", fake_tune)
    plans.sentiment_classifier_report(spark, odd_dir)
    assert (
        recorded_counts
        == [
            [
                (
                    "train",
                    plans.split_train_test(spark, odd_dir)
                    .filter("split = 'train'")
                    .count(),
                )
            ]
        ]
        * 2
    )


@pytest.mark.parametrize("data", ["medium_dir", "learnable_dir"])
def test_cross_validation_selects_best_hyperparameters_per_model(spark, request, data):
    trials = plans.cross_validation_scores(
        spark, request.getfixturevalue(data)
    ).collect()
    expected = {
        "logistic_regression": (["0.1/0.2", "0.1/0.8", "0.01/0.2", "0.01/0.8"], 0.65),
        "decision_tree": (["2", "4"], 0.5),
    }
    assert all(
        len(row.fold_f1) == 3 and row.mean_f1 == pytest.approx(sum(row.fold_f1) / 3)
        for row in trials
    )
    for model, (settings, min_f1) in expected.items():
        rows = [row for row in trials if row.model == model]
        [selected] = [row for row in rows if row.chosen]
        assert [row.setting for row in rows] == settings
        assert selected.mean_f1 == max(row.mean_f1 for row in rows) >= min_f1


def test_report_includes_row_counts_and_test_metrics(spark, medium_dir, tmp_path):
    regression, tree = plans.sentiment_classifier_report(
        spark, medium_dir, str(tmp_path / "report")
    ).collect()
    posts = by_hand.read_table_rows(medium_dir, "airline_posts")
    splits = Counter(
        row.split for row in plans.split_train_test(spark, medium_dir).collect()
    )
    expected_counts = (
        len(posts),
        sum(bool(row[4]) for row in posts),
        splits.total(),
        splits["train"],
        splits["test"],
    )
    assert regression[1:6] == tree[1:6] == expected_counts
    assert (
        classifiers.LogisticRegressionConfig(
            regression.reg_param, regression.elastic_net
        )
        in classifiers.REGRESSION_GRID
    )
    assert (regression.max_depth, tree.reg_param, tree.elastic_net, tree.max_depth) == (
        None,
        None,
        None,
        4,
    )
    assert regression.accuracy > 0.75 and tree.accuracy > 0.6

    lines = read_output_lines(tmp_path / "report")
    assert f"Test rows: {splits['test']}" in lines
    assert f"decision tree weighted f1: {100 * tree.weighted_f1:.2f}%" in lines
    assert sum(line.endswith("%") for line in lines) == 8


def test_lexicon_report_formats_metrics_as_percentages(spark, odd_dir, tmp_path):
    metrics = plans.lexicon_classifier_metrics(
        spark, odd_dir, str(tmp_path / "report")
    ).collect()
    expected = [
        f"word lists {row.metric.replace('_', ' ')}: {100 * row.value:.2f}%"
        for row in metrics
    ]
    assert read_output_lines(tmp_path / "report") == expected


@pytest.mark.parametrize(
    "grid", [classifiers.REGRESSION_GRID[:1], classifiers.TREE_GRID[:1]]
)
def test_training_handles_single_label_and_empty_fold(spark, grid):
    examples = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [("neutral", 0, ["1", "2"]), ("neutral", 1, ["2"]), ("neutral", 1, [])],
    )
    _, model = classifiers.tune(examples, grid)
    assert_rows(
        classifiers.predict(model, examples).select("prediction", "probability"),
        [("neutral", 1.0)] * 3,
    )


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no training rows"):
        classifiers.fit(
            create_df(spark, EXAMPLES_SCHEMA, []), classifiers.DEFAULT_REGRESSION
        )


def test_streaming_predictions_agree_with_strong_lexicon_polarity(spark, medium_dir):
    posts = by_hand.read_table_rows(medium_dir, "live_posts")
    texts = {
        post_id: text
        for post_id, *_, lang, text in posts
        if lang == "en" and text is not None
    }
    predictions = feed_plans.stream_model_sentiment(spark, medium_dir).collect()
    assert sorted(row.post_id for row in predictions) == sorted(texts)
    lexicon = by_hand.read_word_sets(medium_dir)
    for sign, label in ((1, "positive"), (-1, "negative")):
        predicted = [
            row.prediction
            for row in predictions
            if sign * by_hand.compute_polarity(texts[row.post_id], lexicon) > 1
        ]
        assert predicted.count(label) >= 0.8 * len(predicted) > 0


@pytest.mark.parametrize(
    "setting",
    [
        classifiers.DecisionTreeConfig(2, width=16),
        classifiers.NeuralNetConfig(iterations=1, width=16),
    ],
)
def test_low_dimensional_vectors_preserve_total_token_count(spark, setting):
    rows = [
        (LABELS[i % 3], 0, [str(7 * i + offset) for offset in range(i)])
        for i in range(60)
    ]
    examples = create_df(spark, EXAMPLES_SCHEMA, rows)
    vectors = classifiers.fit(examples, setting).stages[0].transform(examples).collect()
    assert all(
        len(row.features) == 16 and row.features.toArray().sum() == len(row.buckets)
        for row in vectors
    )


@pytest.mark.parametrize("n_rows", [2000, 6000])
def test_dense_rows_per_partition_are_bounded(spark, n_rows):
    n_features = 1 << 16
    examples = spark.range(n_rows, numPartitions=2).selectExpr(
        "'neutral' AS label", "array(string(id)) AS buckets"
    )
    with classifiers._vectorize_training_data(examples, n_features) as vectorized:
        partition_sizes = [
            size
            for _, size in vectorized.vectors.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == n_rows and 4 * n_features * max(partition_sizes) <= 70e6
    )


def test_fits_that_saturate_the_cluster_run_sequentially(spark, monkeypatch):
    rows = [(label, fold, [label]) for label in LABELS for fold in range(3)] * 4
    monkeypatch.setattr(
        classifiers,
        "DENSE_CELLS_PER_TASK",
        len(rows) * classifiers.MAX_DENSE_FEATURES // 2,
    )
    monkeypatch.setattr(
        classifiers, "FULL_LOAD", 1 / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        classifiers, "concurrently", lambda *_: pytest.fail("the fits ran side by side")
    )
    [trial] = classifiers.cross_validate(
        create_df(spark, EXAMPLES_SCHEMA, rows), classifiers.TREE_GRID[:1]
    )
    assert trial.fold_f1 == pytest.approx([1.0] * 3)


def test_skipped_fold_has_no_score(spark):
    examples = create_df(
        spark, EXAMPLES_SCHEMA, [("neutral", 0, ["1"]), ("neutral", 1, ["1"])]
    )
    [trial] = classifiers.cross_validate(examples, classifiers.TREE_GRID[:1])
    assert (trial.fold_f1, trial.mean_f1) == ([1.0, 1.0, None], 1.0)


def classify_with_trained_network(spark, data_dir: str):
    stop_words = features.get_lowercase_stop_words(
        read_table(spark, data_dir, "word_lists")
    )
    model = SentimentModel.train(
        read_table(spark, data_dir, "airline_posts"),
        stop_words,
        classifiers.NeuralNetConfig(),
    )
    posts = feed.deduplicate_english_posts(read_table(spark, data_dir, "live_posts"))
    return feed.explode_sentences(posts, model.classify_sentences)


def test_neural_net_classifies_every_sentence_and_correlates_with_lexicon(
    spark, medium_dir
):
    lexicon_classes = spark.createDataFrame(
        run_sql(medium_dir, feed_sql.SENTENCE_CLASSES)
    )
    neural_classes = classify_with_trained_network(spark, medium_dir).toDF(
        *lexicon_classes.columns[:3], "neural", "_"
    )
    joined = lexicon_classes.join(neural_classes, lexicon_classes.columns[:3], "full")
    summary = joined.agg(
        count("*"),
        count("neural"),
        collect_set("neural"),
        corr("neural", "sentiment_class"),
    )
    n_rows, n_classified, classes, correlation = summary.first()
    assert n_rows == n_classified == lexicon_classes.count()
    assert sorted(classes) == [0, 1, 2, 3, 4] and correlation > 0.6


def test_neural_net_handles_edge_cases_and_classifies_unambiguous_sentences(
    spark, learnable_dir
):
    classified = classify_with_trained_network(spark, learnable_dir).collect()
    expected = collect_sorted_rows(run_sql(learnable_dir, feed_sql.SENTENCE_CLASSES))
    assert sorted(row[:3] for row in classified) == sorted(row[:3] for row in expected)
    assert {
        row.sentence: row.bucket for row in classified if row.post_id == -1
    } == UNAMBIGUOUS_SENTENCES


def test_top_weighted_words_per_label_agree_with_lexicon(spark, medium_dir):
    lexicon = by_hand.read_word_sets(medium_dir)
    stop_words = {word.lower() for word in lexicon["stop"]} | {""}
    texts = (
        by_hand.without_punctuation(text).lower()
        for text in read_labelled_texts(medium_dir).values()
    )
    doc_freq = Counter(
        word
        for text in texts
        for word in {*by_hand.split_at(text, by_hand.WHITESPACE)} - stop_words
    )
    top_words = (
        plans.sentiment_model_top_words(spark, medium_dir).orderBy("rank").collect()
    )
    assert all(row.n_rows == doc_freq[row.word] >= 10 for row in top_words)
    for label, opposite in zip(LABELS, reversed(LABELS)):
        label_rows = [row for row in top_words if row.label == label]
        assert [
            row.rank
            for row in sorted(label_rows, key=lambda row: (-row.weight, row.word))
        ] == list(range(1, 21))
        n_matching, n_opposite = (
            sum(row.word in lexicon[name] for row in label_rows)
            for name in (label, opposite)
        )
        assert label == "neutral" or n_matching >= max(5, n_opposite + 1)


def test_single_label_dataset_produces_no_top_words(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["airline_posts"] = [
        row for row in tables["airline_posts"] if row[3] not in LABELS[:2]
    ]
    assert (
        plans.sentiment_model_top_words(
            spark, write_dataset(tmp_path, tables)
        ).collect()
        == []
    )


def test_preview_prints_twenty_rows_without_truncation(spark, medium_dir, capsys):
    subset = plans.limit_labelled_posts(spark, medium_dir).orderBy("row_no").collect()
    stdout = capsys.readouterr().out
    assert "\n|20 " in stdout and "\n|21 " not in stdout
    assert all(row.text in stdout for row in subset[:20] if row.text.isprintable())
