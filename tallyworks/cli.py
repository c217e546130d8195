"""Command-line interface. Run ``python -m tallyworks <command> ...`` or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import (
    baskets,
    classification,
    ingestion,
    ratings,
    routes,
    topics,
    unpacked_files,
    words,
)
from tallyworks.operators import classifiers
from tallyworks.operators.feed import get_tracked_keywords
from tallyworks.operators.itemsets import MIN_SUPPORT
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.recursive_network import RecursiveNetwork
from tallyworks.operators.rules import MIN_CONFIDENCE
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.operators.word_lists import load_english_stop_words, create_word_list_df
from tallyworks.plans.catalogue import get_all_plans
from tallyworks.session import build_session
from tallyworks.sources.dataset import SCHEMAS, read_table, stream_folder
from tallyworks.sources.filesystem import require_path_absent
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionLog
from tallyworks.sources.text_files import read_lines, read_word_lists
from tallyworks.sources.urls import (
    Fetcher,
    to_downloads,
    fetch_manifest,
    read_files_as_downloads,
)
from tallyworks.streaming.base import BATCH_INTERVAL
from tallyworks.streaming.sentiment import SentimentMessages

Command = Callable[[SparkSession, argparse.Namespace], None]

WORD_LISTS_HELP = "folder with one list_name=<name> folder of text files per list"
MANIFEST_HELP = "text files with one URL per line"
BUCKETS_HELP = (
    "the partitions of a new table; a load rewrites only those that it touches"
)
MODEL_KINDS = {
    "regression": classifiers.DEFAULT_REGRESSION,
    "tf-idf": classifiers.TF_IDF_REGRESSION,
    "neural": classifiers.NeuralNetConfig(),
}
MERGED_TABLES = {
    "word-counts": (words.WordCountTable, "book_lines"),
    "rating-totals": (ratings.RatingTotalsTable, "rating_lines"),
    "current-ratings": (ratings.CurrentRatingsTable, "rating_lines"),
    "rater-sketches": (ratings.RaterSketchTable, "rating_lines"),
    "route-history": (routes.RouteHistoryTable, "flights"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Missing or unknown arguments are rejected before Spark starts."""
    args = build_parser().parse_args(argv)
    args.run(
        SparkSession.getActiveSession() or build_session(f"tallyworks {args.command}"),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a Tallyworks job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, **positional_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        for arg_name, help_text in positional_args.items():
            sub.add_argument(arg_name, help=help_text)
        sub.set_defaults(run=handler)
        return sub

    for sub in (
        add_command("fetch", _fetch, manifest=MANIFEST_HELP, output="new table"),
        add_command(
            "fetch-unpack",
            _fetch_unpack,
            manifest=MANIFEST_HELP,
            destination="folder",
            report="new table",
        ),
    ):
        sub.add_argument(
            "--timeout",
            type=float,
            default=Fetcher.timeout_seconds,
            help="seconds per megabyte",
        )
        sub.add_argument(
            "--schemes",
            nargs="+",
            default=Fetcher.schemes,
            help="the URL schemes to allow",
        )

    for name, handler in (
        ("ingest-texts", _ingest_texts),
        ("ingest-archives", _ingest_archives),
        ("refresh", _refresh),
    ):
        sub = add_command(
            name,
            handler,
            downloads="the input, see --source",
            destination="folder to keep current",
        )
        sub.add_argument(
            "--source",
            choices=("downloads", "fetched", "files"),
            default="downloads",
            help="a downloads table, the output of fetch, or a folder of compressed files",
        )
        sub.add_argument(
            "--buckets", type=int, default=DEFAULT_NUM_BUCKETS, help=BUCKETS_HELP
        )
        if handler is _refresh:
            sub.add_argument(
                "--obsolete",
                metavar="FOLDER",
                help="list the files to delete in this new folder",
            )
        else:
            sub.add_argument(
                "--export",
                metavar="FOLDER",
                help="also write plain files into this new folder",
            )

    add_command(
        "top-words", _top_words, books="folder of text files", output="new folder"
    )

    sub = add_command(
        "top-rated", _top_rated, ratings="folder of rating files", output="new folder"
    )
    sub.add_argument("--min-votes", type=int, default=1)

    sub = add_command(
        "classify", _classify, posts="CSV of labelled posts", output="new folder"
    )
    sub.add_argument(
        "--word-lists", help=f"{WORD_LISTS_HELP}; default: English stop words"
    )

    sub = add_command(
        "train", _train, posts="CSV of labelled posts", model="new folder"
    )
    sub.add_argument(
        "--word-lists", help=f"{WORD_LISTS_HELP}; default: English stop words"
    )
    sub.add_argument("--kind", choices=MODEL_KINDS, default="regression")

    add_command(
        "topics",
        _topics,
        posts="CSV of labelled posts",
        output="CSV folder to append to",
    )

    sub = add_command(
        "baskets",
        _baskets,
        lines="CSV of order lines",
        products="CSV of products",
        output="folder",
    )
    sub.add_argument("--min-support", type=float, default=MIN_SUPPORT)
    sub.add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)

    sub = add_command("routes", _routes, flights="CSV of flights")
    sub.add_argument(
        "--cities",
        nargs=3,
        default=(routes.HUB, routes.VIA, routes.END),
        metavar=("HUB", "VIA", "END"),
    )

    sub = add_command(
        "live-sentiment", _live_sentiment, topic="the topic to publish to"
    )
    sub.add_argument("keywords", nargs="+", help="a post must mention one of these")
    sub.add_argument(
        "--posts", required=True, help="folder in which files of posts land"
    )
    sub.add_argument("--format", choices=("parquet", "json"), default="parquet")
    sub.add_argument(
        "--destination",
        required=True,
        help="folder for the checkpoint and the topic's stand-in",
    )
    scorer_group = sub.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument(
        "--word-lists", help=f"score with word lists: {WORD_LISTS_HELP}"
    )
    scorer_group.add_argument(
        "--model", help="score with the model stored in this folder"
    )
    scorer_group.add_argument(
        "--network",
        help="score with the word_vectors and model_weights of this dataset folder",
    )
    sub.add_argument(
        "--brokers", help="Kafka bootstrap servers; default: publish to a folder"
    )
    sub.add_argument("--interval", default=BATCH_INTERVAL, help="time between batches")
    sub.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all landed posts are published",
    )

    sub = add_command("merge", _merge)
    sub.add_argument("kind", choices=MERGED_TABLES)
    sub.add_argument("load", help="Parquet table with the new rows")
    sub.add_argument("table", help="folder of the stored table")
    sub.add_argument(
        "--buckets", type=int, default=DEFAULT_NUM_BUCKETS, help=BUCKETS_HELP
    )

    sub = add_command("folders", _folders, table="folder of a stored table")
    sub.add_argument(
        "--superseded",
        action="store_true",
        help="list instead what only older versions use",
    )

    sub = add_command("plan", _plan)
    sub.add_argument(
        "name", choices=get_all_plans(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir", help="dataset folder")
    sub.add_argument(
        "--output",
        help="where a plan that stores files, or a stream's state, keeps them",
    )
    sub.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing it",
    )
    return parser


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a list of URLs across the cluster."""
    fetched = fetch_manifest(
        _read_manifest(spark, args),
        args.output,
        Fetcher(tuple(args.schemes), args.timeout),
    )
    fetched.groupBy("status").count().show()


def _fetch_unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a list of URLs and unpack their bodies, of any size, as ordinary files."""
    require_path_absent(spark, args.report)
    fetcher = Fetcher(tuple(args.schemes), args.timeout)
    report = unpacked_files.fetch_and_unpack(
        _read_manifest(spark, args), args.destination, fetcher
    )
    report.write.parquet(args.report)
    report.groupBy("status").count().show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a folder of decompressed texts and extracted archives up to date."""
    folder = unpacked_files.UnpackedFolder(spark, args.destination, args.buckets)
    folder.refresh(_read_downloads(spark, args)).groupBy(
        "kind", "change"
    ).count().show()
    if args.obsolete:
        folder.obsolete().write.text(args.obsolete)


def _ingest_texts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the current version of every .bz2 and .gz download, decompressed."""
    report = ingestion.ingest_texts(
        _read_downloads(spark, args), args.destination, args.buckets
    )
    report.groupBy("status", "landed").count().show()
    if args.export:
        ingestion.TextIngestion(spark, args.destination).export(args.export)


def _ingest_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the entries of the current version of every ZIP download."""
    entries = ingestion.ingest_archives(
        _read_downloads(spark, args), args.destination, args.buckets
    )
    print(f"Stored entries: {entries.count()}")
    if args.export:
        ingestion.ArchiveIngestion(spark, args.destination).export(args.export)


def _top_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the 20 most frequent long words of a folder of books."""
    words.write_top_words(spark, args.books, args.output)


def _top_rated(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the 20 movies with the best mean rating."""
    ratings.write_top_rated(spark, args.ratings, args.output, args.min_votes)


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune a regression and a tree for sentiment and report their quality."""
    classification.report_classifiers(
        spark, args.posts, args.output, _load_stop_words(spark, args)
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a sentiment model on all labelled posts and store it for live-sentiment."""
    classification.train_and_save_model(
        spark,
        args.posts,
        args.model,
        MODEL_KINDS[args.kind],
        _load_stop_words(spark, args),
    )


def _topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the topics of the best and the worst airline."""
    topics.write_best_and_worst_topics(spark, args.posts, args.output)


def _baskets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write frequent itemsets and association rules."""
    baskets.write_patterns(
        spark,
        args.lines,
        args.products,
        args.output,
        args.min_support,
        args.min_confidence,
    )


def _routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a report on the route graph."""
    routes.report_route_graph(spark, args.flights, *args.cities)


def _live_sentiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a feed of posts and publish the sentiment of those on the keywords."""
    keywords = get_tracked_keywords(
        create_word_list_df(spark, "keyword", args.keywords)
    )
    if args.model:
        scorer = SentimentModel.load(spark, args.model).classify_sentences
    elif args.network:
        tables = (
            read_table(spark, args.network, name)
            for name in ("word_vectors", "model_weights")
        )
        scorer = RecursiveNetwork.load(*tables).classify_sentences
    else:
        scorer = Lexicon(read_word_lists(spark, args.word_lists)).classify_sentences
    job = SentimentMessages(
        spark, args.destination, args.topic, keywords, scorer, args.brokers
    )
    posts = stream_folder(spark, args.posts, "live_posts", args.format)
    if args.catch_up:
        job.catch_up(posts)
    else:
        job.start(posts, args.interval).awaitTermination()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the files of one load into a stored table, unless it holds them already."""
    table_class, source = MERGED_TABLES[args.kind]
    if source == "flights":
        source_df = routes.read_flight_files(spark, args.load)
    else:
        source_df = spark.read.schema(SCHEMAS[source]).parquet(args.load)
    merged = table_class(spark, args.table, args.buckets).add(source_df)
    print(
        "Merged the new files."
        if merged
        else "The table holds all these files already."
    )


def _folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the Parquet folders that make up a stored table, for other tools to read."""
    version_log = VersionLog(spark, args.table)
    print(
        "\n".join(
            version_log.superseded_folders()
            if args.superseded
            else version_log.live_folders()
        )
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made analysis of a dataset folder."""
    plan = get_all_plans()[args.name]
    if args.output and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.name} stores no files of its own. Use --save for its result."
        )
    result = plan(
        spark, args.data_dir, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_word_lists(spark, args.word_lists)
        if args.word_lists
        else load_english_stop_words(spark)
    )


def _read_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_lines(spark, args.manifest)
        .selectExpr("line AS url")
        .filter("trim(url) <> ''")
    )


def _read_downloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source == "files":
        return read_files_as_downloads(spark, args.downloads)
    if args.source == "fetched":
        return to_downloads(spark.read.parquet(args.downloads))
    return spark.read.schema(SCHEMAS["downloads"]).parquet(args.downloads)
