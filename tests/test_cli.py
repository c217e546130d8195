"""Test the CLI commands on small input files. All posts and records are synthetic."""

import bz2
import csv
import json
from pathlib import Path

import pytest

from tallyworks.cli import main
from tallyworks.jobs.ingestion import TextIngestion
from tallyworks.jobs.words import WordCountTable
from tallyworks.plans import airlines_sql, routes_sql, words_sql
from tallyworks.plans.inputs import stage_as_csv
from tests import by_hand
from tests.odd_rows import write_rows, build_zip
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def write_file(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "top-words books",
        "top-words books out extra",
        "live-sentiment topic --posts p --destination d --word-lists w",
        "plan no_such_plan data",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments.split())
    assert exc_info.value.code == 2


def test_top_words(tmp_path):
    write_file(
        tmp_path / "books/a.txt",
        "Elephant, elephant; ELEPHANT-giraffe!\nbecause however zebra giraffe's\n",
    )
    write_file(
        tmp_path / "books/b.txt.bz2", bz2.compress(b"user@example.com shouldn't")
    )
    run("top-words", tmp_path / "books", tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == [
        "elephant\t3",
        "giraffe\t2",
        "shouldn\t1",
        "user@example\t1",
    ]
    with pytest.raises(FileExistsError):
        run("top-words", tmp_path / "books", tmp_path / "out")


def test_top_rated(tmp_path, capsys):
    header = "userId,movieId,rating,timestamp\n"
    records = "1,10,4.0,100\n2,10,5.0,101\n1,20,5.0,102\n3,30,4.5,103 4,30,4.5,104\n"
    ratings = write_file(
        tmp_path / "ratings.csv", f"{header}{records}{header}5,10,bad,105\n5,10\n"
    )
    run("top-rated", ratings, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["20\t5.0", "10\t4.5", "30\t4.5"]
    assert "Malformed records left out: 2" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        run("top-rated", ratings, tmp_path / "out")


def test_baskets_appends_results_in_descending_frequency_and_confidence(tmp_path):
    order_items = ["1,1", "1,2", "2,1", "2,2", "2,3", "3,1", "3,1", "4,3", "5,99"]
    lines = "order_id,product_id,add_to_cart_order,reordered\n" + "".join(
        f"{line},1,0\n" for line in order_items
    )
    products = "product_id,product_name,aisle_id,department_id\n1,milk,1,1\n2,bread,1,1\n3,eggs,1,1\n"
    inputs = write_file(tmp_path / "lines.csv", lines), write_file(
        tmp_path / "products.csv", products
    )
    for _ in range(2):
        run(
            "baskets",
            *inputs,
            tmp_path / "out",
            "--min-support",
            0.5,
            "--min-confidence",
            0.6,
        )
    itemsets = ["pattern,freq", "[milk],3", '"[bread,milk]",2', "[bread],2", "[eggs],2"]
    rules = ["pattern,confidence", "[bread]=>[milk],1.0", f"[milk]=>[bread],{2 / 3}"]
    assert read_output_lines(tmp_path / "out/itemsets") == itemsets * 2
    assert read_output_lines(tmp_path / "out/rules") == rules * 2


def test_baskets_requires_only_id_and_name_columns(tmp_path):
    write_file(tmp_path / "lines/1.csv", "order_id,product_id\n1,1\n")
    write_file(tmp_path / "lines/2.csv", "note,PRODUCT_ID,order_id\nx,1,2\n")
    products = write_file(
        tmp_path / "products.csv", "product_name,product_id\nmilk,1\n"
    )
    run("baskets", tmp_path / "lines", products, tmp_path / "out")
    assert read_output_lines(tmp_path / "out/itemsets") == ["pattern,freq", "[milk],2"]
    with pytest.raises(ValueError, match="order_id"):
        run("baskets", products, products, tmp_path / "out")


def test_routes(tmp_path, capsys):
    header = "ORIGIN_AIRPORT_ID,ORIGIN_CITY_NAME,DEST_AIRPORT_ID,DEST_CITY_NAME\n"
    rows = '01,"A, X",2,B\n01,"A, X",2,B\n5,"A, X",2,B\n01,"A, X",3,C\n2,B,3,C\n3,C,01,"A, X"\n3,C,4,D\n'
    run(
        "routes",
        write_file(tmp_path / "flights.csv", header + rows),
        "--cities",
        "A, X",
        "B",
        "C",
    )
    stdout = capsys.readouterr().out
    for section in (
        "Cities with departures:\n  3\n",
        "Distinct routes:\n  6\n",
        "Routes that leave A, X:\n  A, X: 3\n",
        "Ways from A, X through B to C:\n  2\n",
        "City that most routes enter:\n  B: 2\n",
        "PageRank:\n  C: 1.122943\n  A, X: 1.107945\n  B: 0.769112\n",
        "\n|01 ",
    ):
        assert section in stdout


def test_topics(spark, odd_dir, tmp_path, capsys):
    run("topics", stage_as_csv(spark, odd_dir, "airline_posts"), tmp_path)
    stdout = capsys.readouterr().out
    output_rows = list(csv.DictReader(read_output_lines(tmp_path)))
    for side, airline, mean, _ in collect_sorted_rows(
        run_sql(odd_dir, airlines_sql.BEST_AND_WORST)
    ):
        assert (
            f"The {side} airline is {airline}, with a mean score of {mean:.6f}."
            in stdout
        )
        assert (
            sum((row["side"], row["airline"]) == (side, airline) for row in output_rows)
            == 30
        )


@pytest.fixture
def labelled_posts(tmp_path) -> Path:
    keywords = {"negative": "bad", "neutral": "usual", "positive": "good"}
    rows = "".join(
        f'{label},"The trip {n},\nwas ""{word}"""\n'
        for n in range(40)
        for label, word in keywords.items()
    )
    return write_file(
        tmp_path / "posts.csv", f"airline_sentiment,text\n{rows}mixed,x\nneutral,\n"
    )


def test_classify_does_not_require_ids_or_word_lists(labelled_posts, tmp_path):
    run("classify", labelled_posts, tmp_path / "out")
    report = read_output_lines(tmp_path / "out")
    assert report[:3] == [
        "Rows read: 122",
        "Rows with text: 121",
        "Rows with text and a known label: 120",
    ]
    assert sum(line.endswith("100.00%") for line in report) == 8


@pytest.mark.parametrize("scorer", ["--word-lists", "--model"])
def test_live_sentiment(spark, labelled_posts, tmp_path, scorer):
    if scorer == "--model":
        run("train", labelled_posts, tmp_path / "scorer")
    else:
        write_file(tmp_path / "scorer/list_name=positive/words.txt", "good\n")
        write_file(tmp_path / "scorer/list_name=negative/words.txt", "bad\n")
    posts = [
        {"post_id": 1, "lang": "en", "text": "Good flight. Bad food! As usual."},
        {"post_id": 2, "text": "flight"},
    ]
    write_file(tmp_path / "posts/0.json", "\n".join(map(json.dumps, posts)))
    path_args = [
        "--posts",
        tmp_path / "posts",
        scorer,
        tmp_path / "scorer",
        "--destination",
        tmp_path / "out",
    ]
    for _ in range(2):
        run(
            "live-sentiment",
            "moods",
            "FLIGHT",
            "delay",
            *path_args,
            "--format",
            "json",
            "--catch-up",
        )
    published = spark.read.parquet(str(tmp_path / "out/topics/moods")).select(
        "key", "value"
    )
    assert_rows(published, [(None, "List(5, 0, 3)")])


def test_fetch_then_ingest(spark, tmp_path, capsys):
    text_path = write_file(tmp_path / "files/a.txt.bz2", bz2.compress(b"one\ntwo\n"))
    write_file(
        tmp_path / "files/deeper/b.v1.zip",
        build_zip(("d/", b""), ("d/x.txt", b"x"), ("y.txt", b"y")),
    )
    manifest = write_file(
        tmp_path / "urls.txt",
        f"{text_path.as_uri()}\n\n{(tmp_path / 'missing.gz').as_uri()}\n",
    )
    run("fetch", manifest, tmp_path / "fetched", "--schemes", "file")
    run(
        "ingest-texts",
        tmp_path / "fetched",
        tmp_path / "texts",
        "--source",
        "fetched",
        "--export",
        tmp_path / "t",
    )
    assert (tmp_path / "t/a.txt").read_text() == "one\ntwo\n"
    ingestion = TextIngestion(spark, str(tmp_path / "texts"))
    assert_rows(
        ingestion.contents.read().select("file_name", "content"),
        [("a.txt", b"one\ntwo\n")],
    )
    assert_rows(
        ingestion.report().select("file_name", "status"),
        [("a.txt", "ok"), ("missing", "fetch_failed")],
    )

    run(
        "ingest-archives",
        tmp_path / "files",
        tmp_path / "archives",
        "--source",
        "files",
        "--export",
        tmp_path / "z",
    )
    assert (tmp_path / "z/b/d/x.txt").read_text() == "x"
    assert "Stored entries: 2" in capsys.readouterr().out


def test_fetch_unpack_and_refresh(spark, tmp_path):
    archive = write_file(tmp_path / "files/b.zip", build_zip(("x", b"x"), ("y", b"y")))
    manifest = write_file(tmp_path / "urls.txt", archive.as_uri())
    run(
        "fetch-unpack",
        manifest,
        tmp_path / "unpacked",
        tmp_path / "report",
        "--schemes",
        "file",
    )
    assert (
        tmp_path
        / "unpacked"
        / spark.read.parquet(str(tmp_path / "report")).first().folder
        / "b/y"
    ).exists()

    run("refresh", archive, tmp_path / "plain", "--source", "files")
    archive.write_bytes(build_zip(("x", b"new")))
    run(
        "refresh",
        archive,
        tmp_path / "plain",
        "--source",
        "files",
        "--obsolete",
        tmp_path / "obsolete",
    )
    assert (tmp_path / "plain/archives/b/x").read_text() == "new"
    assert read_output_lines(tmp_path / "obsolete") == ["archives/b/y"]


def test_merge_deduplicates_files_by_content_when_landing_path_is_reused(
    spark, odd_dir, tmp_path, capsys
):
    lines = by_hand.read_table_rows(odd_dir, "book_lines")
    for batch in ([row for row in lines if row[0] == "book 1.txt"], lines, lines):
        write_rows(tmp_path / "landing.parquet", "book_lines", batch)
        run(
            "merge",
            "word-counts",
            tmp_path / "landing.parquet",
            tmp_path / "table",
            "--buckets",
            2,
        )
    assert_matches_sql(
        WordCountTable(spark, str(tmp_path / "table")).read(),
        odd_dir,
        words_sql.WORD_TOTALS,
    )
    run("folders", tmp_path / "table")
    assert capsys.readouterr().out.count("/part=") == 2


def test_plan(spark, odd_dir, tmp_path):
    run(
        "plan",
        "stream_city_degrees",
        odd_dir,
        "--output",
        tmp_path / "state",
        "--save",
        tmp_path / "result",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), odd_dir, routes_sql.CITY_DEGREES
    )
    assert (tmp_path / "state/edges/batch=0").exists()
