"""Each stream is fed shuffled rows in several micro-batches, interrupted mid-batch and restarted."""

import random
import shutil
import time
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, transform

from tallyworks.operators.features import get_lowercase_stop_words
from tallyworks.operators.feed import (
    add_keyword_authors,
    aggregate_daily_keyword_authors,
    deduplicate_english_posts,
    get_tracked_keywords,
)
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.plans import (
    airlines_sql,
    baskets_sql,
    feed_sql,
    ratings_sql,
    routes_sql,
    words_sql,
)
from tallyworks.plans.downloads import stream_ingest_downloads
from tallyworks.plans.feed import stream_keyword_authors_approx
from tallyworks.sources.dataset import read_table, stream_folder, stream_table
from tallyworks.streaming.airlines import DailyAirlineSentiment
from tallyworks.streaming.base import STATE_SETTINGS, StreamJob
from tallyworks.streaming.baskets import CurrentBaskets
from tallyworks.streaming.deliveries import deduplicate_posts
from tallyworks.streaming.downloads import CurrentFiles
from tallyworks.streaming.feed import (
    EnglishWords,
    HourlyKeywordSentiment,
    KeywordAuthors,
    KeywordPosts,
    PostArchive,
)
from tallyworks.streaming.ratings import MonthlyTopRated
from tallyworks.streaming.routes import CityDegrees
from tallyworks.streaming.sentiment import ModelSentiment, SentimentMessages
from tallyworks.streaming.words import TopWords, TrendingWords
from tests import by_hand
from tests.odd_rows import write_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

# (job class, source table, names of extra constructor arguments, reference SQL for the final result)
JOBS = [
    (TopWords, "book_lines", [], words_sql.TOP_WORDS),
    (MonthlyTopRated, "rating_lines", [], ratings_sql.MONTHLY_TOP_RATED),
    (DailyAirlineSentiment, "airline_posts", [], airlines_sql.DAILY_STANDINGS),
    (
        CurrentBaskets,
        "order_products",
        ["products"],
        baskets_sql.BASKETS_WITH_LINE_COUNTS,
    ),
    (CityDegrees, "flights", [], routes_sql.CITY_DEGREES),
    (KeywordPosts, "live_posts", ["keywords"], feed_sql.KEYWORD_POSTS),
    (EnglishWords, "live_posts", [], feed_sql.ENGLISH_WORDS),
    (PostArchive, "live_posts", [], feed_sql.UNIQUE_POSTS),
    (
        HourlyKeywordSentiment,
        "live_posts",
        ["keywords", "scorer"],
        feed_sql.HOURLY_KEYWORD_SENTIMENT,
    ),
    (TrendingWords, "live_posts", ["word_lists"], feed_sql.TRENDING_WORDS),
    (
        SentimentMessages,
        "live_posts",
        ["topic", "keywords", "scorer"],
        feed_sql.SENTIMENT_MESSAGES,
    ),
]


@pytest.fixture(scope="module")
def given(spark, odd_dir) -> dict:
    word_lists = read_table(spark, odd_dir, "word_lists")
    return {
        "products": read_table(spark, odd_dir, "products"),
        "word_lists": word_lists,
        "keywords": get_tracked_keywords(word_lists),
        "scorer": Lexicon(word_lists).classify_sentences,
        "topic": "moods",
    }


@pytest.fixture
def interrupted_run(spark, odd_dir, tmp_path) -> Callable[..., StreamJob]:
    """Return a runner that processes two batches, deletes the second commit and restarts with a third pending."""

    def run(make_job: Callable[[str], StreamJob], table: str) -> StreamJob:
        rows = by_hand.read_table_rows(odd_dir, table)
        random.Random(6).shuffle(rows)
        landing = tmp_path / "landing"
        destination = tmp_path / "destination"

        def catch_up() -> StreamJob:
            return make_job(str(destination)).catch_up(
                stream_folder(spark, str(landing), table, files_per_batch=1)
            )

        write_rows(landing / "0.parquet", table, rows[0::3])
        write_rows(landing / "1.parquet", table, rows[1::3])
        catch_up()
        for commit_file in (destination / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        write_rows(landing / "2.parquet", table, rows[2::3])
        catch_up()
        return catch_up()

    return run


@pytest.mark.parametrize(
    ("job", "table", "arguments", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, given, interrupted_run, job, table, arguments, sql
):
    finished_job = interrupted_run(
        lambda path: job(spark, path, *(given[name] for name in arguments)), table
    )
    assert_matches_sql(finished_job.read(), odd_dir, sql)


def test_current_files_are_independent_of_download_order(
    spark, odd_dir, interrupted_run
):
    job = interrupted_run(lambda path: CurrentFiles(spark, path), "downloads")
    assert_rows(
        job.read(), collect_sorted_rows(stream_ingest_downloads(spark, odd_dir))
    )
    status_counts = job.landing.outcomes.read().groupBy("status").count()
    assert_rows(
        status_counts, [("ok", 8), ("corrupt", 5), ("fetch_failed", 3), ("no_codec", 2)]
    )


def test_authors_are_deduplicated_across_batches(
    spark, odd_dir, given, interrupted_run
):
    posts = {row[0]: row for row in by_hand.read_table_rows(odd_dir, "live_posts")}
    authors = defaultdict(list)
    for post_id, *_, keywords in collect_sorted_rows(
        run_sql(odd_dir, feed_sql.KEYWORD_POSTS)
    ):
        for keyword in keywords:
            authors[posts[post_id][2].date(), keyword].append(posts[post_id][1])
    expected = [(*key, len(users), len(set(users))) for key, users in authors.items()]
    job = interrupted_run(
        lambda path: KeywordAuthors(spark, path, given["keywords"]), "live_posts"
    )
    assert_rows(job.read(), expected)
    assert_rows(stream_keyword_authors_approx(spark, odd_dir), expected)


def test_merged_author_sketches_are_accurate_at_high_cardinality(spark, given):
    posts = spark.range(200_000).selectExpr(
        "id % 70000 AS user_id", "timestamp(0) AS created_at", "'flight' AS text"
    )
    batches = (
        posts.filter(f"user_id % 5 <> {excluded_bucket}") for excluded_bucket in (0, 1)
    )
    sketches = (
        aggregate_daily_keyword_authors(batch, given["keywords"]) for batch in batches
    )
    [merged] = add_keyword_authors(DataFrame.union(*sketches)).collect()
    assert merged.n_deliveries == 320_000 and merged.n_authors == pytest.approx(
        70_000, rel=0.03
    )


def test_restarted_stream_reuses_trained_model(spark, odd_dir, given, interrupted_run):
    trained_models = []

    def train() -> SentimentModel:
        stop_words = get_lowercase_stop_words(given["word_lists"])
        trained_models.append(
            SentimentModel.train(
                read_table(spark, odd_dir, "airline_posts"), stop_words
            )
        )
        return trained_models[-1]

    job = interrupted_run(lambda path: ModelSentiment(spark, path, train), "live_posts")
    [model] = trained_models
    expected = model.predict(
        deduplicate_english_posts(read_table(spark, odd_dir, "live_posts"))
    )
    assert_rows(job.read(), collect_sorted_rows(expected.select(job.read().columns)))


@pytest.mark.parametrize(
    ("job_class", "table", "second_table", "sql"),
    [
        (CityDegrees, "flights", "degrees", routes_sql.CITY_DEGREES),
        (MonthlyTopRated, "rating_lines", "rankings", ratings_sql.MONTHLY_TOP_RATED),
    ],
    ids=["degrees", "rankings"],
)
def test_recovers_from_failure_between_table_writes(
    spark, odd_dir, tmp_path, job_class, table, second_table, sql
):
    def fail_merge(*_):
        raise OSError("stopped")

    job = job_class(spark, str(tmp_path))
    getattr(job, second_table).merge = fail_merge
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_table(spark, odd_dir, table))
    restarted_job = job_class(spark, str(tmp_path)).catch_up(
        stream_table(spark, odd_dir, table)
    )
    assert_matches_sql(restarted_job.read(), odd_dir, sql)


def test_running_stream_publishes_after_each_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    write_rows(
        landing / "0.parquet", "book_lines", [("a.txt", 1, "walrus walrus beaver")]
    )
    job = TopWords(spark, str(tmp_path / "destination"))
    query = job.start(
        stream_folder(spark, str(landing), "book_lines"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(job.read(), [(1, "walrus", 2), (2, "beaver", 1)])
        write_rows(
            tmp_path / "1.parquet", "book_lines", [("a.txt", 2, "beaver beaver")]
        )
        (landing / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        time.sleep(0.2)
        query.processAllAvailable()
        assert_rows(job.read(), [(1, "beaver", 3), (2, "walrus", 2)])
    finally:
        query.stop()
    assert "RocksDB" in Path(job.destination, "checkpoint", "offsets", "0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, odd_dir, tmp_path):
    posts = stream_table(spark, odd_dir, "airline_posts")
    DailyAirlineSentiment(spark, str(tmp_path / "whole")).catch_up(posts)
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "tables",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        DailyAirlineSentiment(spark, str(tmp_path / "tables")).catch_up(posts)


def test_archive_is_partitioned_by_day(spark, odd_dir, tmp_path):
    PostArchive(spark, str(tmp_path)).catch_up(
        stream_table(spark, odd_dir, "live_posts")
    )
    assert sorted(path.name for path in tmp_path.glob("posts/day=*")) == [
        "day=2024-03-04",
        "day=2024-03-05",
    ]


def test_archive_batch_limits_files_per_day_partition(spark, small_dir, tmp_path):
    PostArchive(spark, str(tmp_path), files_per_day=2).catch_up(
        stream_table(spark, small_dir, "live_posts")
    )
    assert (
        max(
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in tmp_path.glob("posts/day=*")
        )
        == 2
    )


def test_deduplication_sends_only_ids_to_python_workers(spark, small_dir):
    plan = get_physical_plan(
        deduplicate_posts(read_table(spark, small_dir, "live_posts"))
    )
    [arrow_node] = [line for line in plan.splitlines() if "Arrow" in line]
    assert "post_id" in arrow_node and "text" not in arrow_node


def test_supports_custom_scorer_and_kafka_sink(
    spark, odd_dir, given, tmp_path, monkeypatch
):
    """No broker is available in tests, so check the options and messages passed to Spark's Kafka sink."""
    save_calls = []

    def classify_as_positive(posts: DataFrame) -> DataFrame:
        return posts.withColumn("classes", transform("sentences", lambda _: lit(4)))

    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: save_calls.append((options, self._df.collect())),
    )
    job = SentimentMessages(
        spark,
        str(tmp_path),
        "moods",
        given["keywords"],
        classify_as_positive,
        "broker.invalid:9092",
    )
    job.catch_up(stream_table(spark, odd_dir, "live_posts"))

    [(options, messages)] = save_calls
    assert options["format"] == "kafka" and options["topic"] == "moods"
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert len(messages) == run_sql(odd_dir, feed_sql.SENTIMENT_MESSAGES).num_rows
    assert all(
        key is None and set(value[5:-1].split(", ")) == {"5"} for key, value in messages
    )
