"""Plans that prepare, train and evaluate sentiment classifiers on ``airline_posts``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.text import is_non_empty
from tallyworks.jobs.classification import (
    GRIDS,
    prepare_examples,
    report_classifiers,
    report_lexicon,
    get_training_rows,
)
from tallyworks.operators import classifiers, features, labelled_posts
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.metrics import compute_confusion_matrix
from tallyworks.operators.tf_idf import with_tf_idf
from tallyworks.operators.word_lists import WordList
from tallyworks.operators.word_weights import get_top_weighted_words
from tallyworks.parallelism import concurrently
from tallyworks.plans.inputs import stage_as_csv
from tallyworks.sources.dataset import read_table
from tallyworks.workspace import materialize_locally, new_scratch_path, create_local_df

PREVIEW_ROWS = 200
PREVIEW_ROWS_SHOWN = 20
PREDICTION_COLUMNS = ("label_id", "post_id", "label", "split", "prediction")
CV_RESULT_SCHEMA = "model string, setting string, fold_f1 array<double>, mean_f1 double, chosen boolean"


def sentiment_classifier_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate tuned logistic regression and decision tree models on held-out posts, and write a report."""
    posts_csv = stage_as_csv(spark, data_dir, "airline_posts")
    path = output or new_scratch_path(spark, "classifier-report")
    return report_classifiers(spark, posts_csv, path, _read_word_lists(spark, data_dir))


def clean_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each post, tokenize it and remove stop words."""
    tokens = features.with_tokens(
        _read_posts_with_text(spark, data_dir), _stop_words(spark, data_dir)
    )
    return tokens.select("label_id", "clean_text", "tokens")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train/test splits and cross-validation folds to valid posts."""
    valid_posts = labelled_posts.filter_valid_posts(_read_posts(spark, data_dir))
    return labelled_posts.assign_splits(valid_posts.select("label_id", "post_id"))


def limit_labelled_posts(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a small, deterministic subset of valid posts and print the first rows without truncation."""
    subset = materialize_locally(
        labelled_posts.preview_valid_posts(_read_posts(spark, data_dir), n_rows)
    )
    subset.orderBy("row_no").show(PREVIEW_ROWS_SHOWN, truncate=False)
    return subset


def index_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by frequency and compute each label's share of the rows."""
    return labelled_posts.index_labels(_read_posts(spark, data_dir))


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's hashed term frequencies, with one row per term."""
    posts = _read_posts_with_text(spark, data_dir)
    return features.hash_frequencies(
        features.term_frequencies(posts, _stop_words(spark, data_dir))
    )


def post_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each post."""
    posts = _read_posts_with_text(spark, data_dir)
    return with_tf_idf(
        features.term_frequencies(posts, _stop_words(spark, data_dir)),
        "term",
        posts.count(),
    )


def logistic_sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression on the training set and return predictions for all valid posts."""
    examples = _load_examples(spark, data_dir)
    _, model = classifiers.tune(
        get_training_rows(examples), classifiers.REGRESSION_GRID
    )
    return classifiers.predict(model, examples).select(
        *PREDICTION_COLUMNS, "probability"
    )


def tree_sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a decision tree on the training set and return predictions for all valid posts."""
    examples = _load_examples(spark, data_dir)
    _, model = classifiers.tune(get_training_rows(examples), classifiers.TREE_GRID)
    return classifiers.predict(model, examples).select(*PREDICTION_COLUMNS, "leaf")


def tf_idf_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF weights and a logistic regression on the training set and return predictions for all valid posts."""
    examples = _load_examples(spark, data_dir)
    model = classifiers.fit(get_training_rows(examples), classifiers.TF_IDF_REGRESSION)
    return classifiers.predict(model, examples).select(*PREDICTION_COLUMNS)


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold F1 scores for each hyperparameter setting, flagging the best setting per model."""
    training = get_training_rows(_load_examples(spark, data_dir))
    grid_results = concurrently(
        spark, lambda grid: classifiers.cross_validate(training, grid), GRIDS
    )
    rows = [
        {
            "model": result.setting.model,
            "setting": str(result.setting),
            "fold_f1": result.fold_f1,
            "mean_f1": result.mean_f1,
            "chosen": result is classifiers.select_best_result(cv_results),
        }
        for cv_results in grid_results
        for result in cv_results
    ]
    return create_local_df(spark, rows, CV_RESULT_SCHEMA)


def sentiment_model_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted words per label from a logistic regression fitted on all valid posts."""
    return get_top_weighted_words(
        _read_posts(spark, data_dir), _stop_words(spark, data_dir)
    )


def lexicon_classifier_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate lexicon-based sentiment predictions against the human labels, and write a report."""
    path = output or new_scratch_path(spark, "lexicon-report")
    return report_lexicon(
        _read_posts(spark, data_dir), _read_word_lists(spark, data_dir), path
    )


def lexicon_confusion_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix of lexicon predictions against human labels for each airline."""
    posts = labelled_posts.filter_valid_posts(_read_posts(spark, data_dir)).filter(
        is_non_empty(col("airline"))
    )
    return compute_confusion_matrix(
        Lexicon(_read_word_lists(spark, data_dir)).predict(posts), ["airline"]
    )


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_posts")


def _read_posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_posts(spark, data_dir).filter(labelled_posts.has_text())


def _read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists")


def _stop_words(spark: SparkSession, data_dir: str) -> WordList:
    return features.get_lowercase_stop_words(_read_word_lists(spark, data_dir))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(
        _read_posts(spark, data_dir),
        _read_word_lists(spark, data_dir),
        ["label_id", "post_id"],
    )
