"""Jobs that train and evaluate sentiment classifiers on post text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, when, xxhash64

from tallyworks.operators import classifiers, labelled_posts
from tallyworks.operators.features import get_lowercase_stop_words, with_hash_buckets
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.metrics import METRICS, compute_metrics
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.parallelism import concurrently, ensure_min_partitions
from tallyworks.sources.csv_files import read_csv_as_text
from tallyworks.sources.filesystem import require_path_absent
from tallyworks.sources.text_files import write_report
from tallyworks.workspace import materialize, materialize_locally, create_local_df

REPORT_SCHEMA = (
    "model string, n_raw bigint, n_with_text bigint, n_usable bigint, n_train bigint, n_test bigint, "
    "reg_param double, elastic_net double, max_depth int, accuracy double, weighted_f1 double, "
    "weighted_precision double, weighted_recall double"
)
POST_COLUMNS = ("airline_sentiment", "text")
GRIDS = (classifiers.REGRESSION_GRID, classifiers.TREE_GRID)


def prepare_examples(
    posts: DataFrame, word_lists: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid posts with ``label``, ``split``, ``fold`` and ``buckets``, tokenized once for all model fits."""
    split_posts = labelled_posts.assign_splits(
        labelled_posts.filter_valid_posts(ensure_min_partitions(posts))
    )
    examples = with_hash_buckets(
        split_posts.select(*extra_columns, "label", "split", "fold", "text"),
        get_lowercase_stop_words(word_lists),
    )
    return materialize(examples, "examples")


def get_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == "train")


def report_classifiers(
    spark: SparkSession, posts_csv: str, output_path: str, word_lists: DataFrame
) -> DataFrame:
    """Tune regression and decision tree classifiers on the same training split and write their test metrics."""
    require_path_absent(spark, output_path)
    featurized_posts = with_hash_buckets(
        _add_flags_and_splits(ensure_min_partitions(_read_posts(spark, posts_csv))),
        get_lowercase_stop_words(word_lists),
    )
    posts = materialize(featurized_posts, "posts")
    examples = posts.filter(col("label").isNotNull())
    counts = _count_rows(posts)

    def tune_and_evaluate(grid: Sequence[classifiers.ModelConfig]) -> dict:
        config, model = classifiers.tune(get_training_rows(examples), grid)
        metrics = compute_metrics(
            classifiers.predict(model, examples.filter(col("split") == "test"))
        ).first()
        return {
            "model": config.model,
            **counts.asDict(),
            **vars(config),
            **(metrics.asDict() if metrics else {}),
        }

    results = concurrently(spark, tune_and_evaluate, GRIDS)
    lines = [
        f"Rows read: {counts.n_raw}",
        f"Rows with text: {counts.n_with_text}",
        f"Rows with text and a known label: {counts.n_usable}",
        f"Training rows: {counts.n_train}",
        f"Test rows: {counts.n_test}",
    ]
    for result in results:
        lines += ["", *_format_metrics(result["model"], result)]
    write_report(spark, lines, output_path)
    return create_local_df(spark, results, REPORT_SCHEMA)


def train_and_save_model(
    spark: SparkSession,
    posts_csv: str,
    output_path: str,
    config: classifiers.ModelConfig,
    word_lists: DataFrame,
) -> None:
    """Train a model with ``config`` on all valid posts and save it to a new directory for inference."""
    require_path_absent(spark, output_path)
    posts = read_csv_as_text(spark, posts_csv, POST_COLUMNS)
    SentimentModel.train(posts, get_lowercase_stop_words(word_lists), config).save(
        output_path
    )


def report_lexicon(
    posts: DataFrame, word_lists: DataFrame, output_path: str
) -> DataFrame:
    """Evaluate the lexicon classifier on all valid posts, write a report and return ``(metric, value, n)`` rows."""
    require_path_absent(posts.sparkSession, output_path)
    metrics = materialize_locally(
        compute_metrics(
            Lexicon(word_lists).predict(labelled_posts.filter_valid_posts(posts))
        )
    )
    lines = [
        line
        for row in metrics.collect()
        for line in _format_metrics("word_lists", row.asDict())
    ]
    write_report(posts.sparkSession, lines, output_path)
    return metrics.unpivot("n", list(METRICS), "metric", "value").select(
        "metric", "value", "n"
    )


def _read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from CSV. Posts without a numeric ID use a text hash, so their duplicates share the same split."""
    posts = read_csv_as_text(spark, path, POST_COLUMNS)
    id_columns = [
        col(name).try_cast("bigint")
        for name in posts.columns
        if name.lower() == "post_id"
    ]
    return posts.select(
        coalesce(*id_columns, xxhash64("text")).alias("post_id"),
        "airline_sentiment",
        "text",
    )


def _add_flags_and_splits(posts: DataFrame) -> DataFrame:
    """Add ``has_text``, ``split`` and ``fold`` to every row. ``label`` and ``text`` are null for invalid rows."""
    is_valid = labelled_posts.has_text() & labelled_posts.has_known_label()
    return labelled_posts.assign_splits(posts).select(
        labelled_posts.has_text().alias("has_text"),
        when(is_valid, col("airline_sentiment")).alias("label"),
        when(is_valid, col("text")).alias("text"),
        "split",
        "fold",
    )


def _count_rows(posts: DataFrame) -> Row:
    counts = posts.selectExpr(
        "count(*) AS n_raw",
        "count_if(has_text) AS n_with_text",
        "count(label) AS n_usable",
        *(
            f"count(label) FILTER (WHERE split = '{split}') AS n_{split}"
            for split in ("train", "test")
        ),
    )
    return counts.first()


def _format_metrics(model_name: str, metrics: dict) -> list[str]:
    return [
        f"{model_name} {metric}: {metrics[metric]:.2%}".replace("_", " ")
        for metric in METRICS
        if metric in metrics
    ]
