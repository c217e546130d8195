import bz2
import gzip
import hashlib
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from tallyworks.operators.column_profile import profile_columns, with_inferred_types
from tallyworks.sources import csv_files, text_files
from tallyworks.sources.plain_files import write_files
from tests.support import assert_rows, create_df, read_output_lines, utc


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    rng = random.Random(3)
    alphabet = [*'"",,\\  \t\r\n#a', "\r\n", "\0", "null", "é", "🙂", "\ufeff"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 9))) for _ in range(5000)]
    timestamps = [utc(2024, 2, 1, 1, 2, 3, 456_789), utc(1901, 1, 1), None]
    rows = [
        (text, row_id, rng.choice(timestamps), text)
        for row_id, text in enumerate([*texts, None, "x" * 10**6])
    ]
    schema = "first string, id int, at timestamp, last string"
    csv_files.write_csv(create_df(spark, schema, rows), str(tmp_path / "csv"))
    assert_rows(csv_files.read_csv(spark, str(tmp_path / "csv"), schema), rows)


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_rejects_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "input.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        csv_files.read_csv(spark, str(tmp_path), "a int, b int").collect()


@pytest.mark.parametrize(("keep_empty", "quoted_nothing"), [(False, None), (True, "")])
def test_selects_string_columns_by_name_from_csv_with_extra_columns(
    spark, tmp_path, keep_empty, quoted_nothing
):
    (tmp_path / "input.csv").write_bytes(
        b'EXTRA,CITY,ID,\r\nx,"Las Vegas, NV",007,\r\ny,,"",\r\n'
    )
    selected = csv_files.read_csv_as_text(
        spark, str(tmp_path), keep_empty=keep_empty
    ).select("id", "city")
    assert_rows(selected, [("007", "Las Vegas, NV"), (quoted_nothing, None)])


def test_large_csv_is_split_across_partitions_but_multiline_csv_is_not(spark, tmp_path):
    (tmp_path / "large [1] *.csv").write_text(
        "id,city\n" + '1,"Las Vegas, NV ""x"""\n' * 200_000
    )
    (tmp_path / "broken 100%.csv").write_text('id,city\n2,"two\nlines"\n')
    df = csv_files.read_csv_as_text(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    actual = df.groupBy("id", "city").agg(count("*"), count_distinct("task") > 1)
    assert_rows(
        actual,
        [("1", 'Las Vegas, NV "x"', 200_000, True), ("2", "two\nlines", 1, False)],
    )


def test_csv_reader_uses_per_file_headers_and_validates_required_columns(
    spark, tmp_path
):
    for name, content in {
        "one": "a,b\n1,2\n",
        "two": "\nC,A\n3,4\n",
        "bare": "a\n",
        "empty": "",
    }.items():
        (tmp_path / f"{name}.csv").write_text(content)
    df = csv_files.read_csv_as_text(spark, str(tmp_path), ["a"])
    assert_rows(df.select("a", "b", "c"), [("1", "2", None), ("4", None, "3")])
    with pytest.raises(ValueError, match="bare.csv lacks"):
        csv_files.read_csv_as_text(spark, str(tmp_path), ["b"])


def test_write_files_escapes_names_to_prevent_path_traversal(spark, tmp_path):
    escaped_paths = {
        "a/b.txt.gz": "a/b.txt.gz",
        "../up": "%../up",
        "/root": "%/root",
        "a//./../c": "a/%/%./%../c",
        "%../up": "%25../up",
        "": "%%file",
        "a": "a%file",
        "..\\é\0...": "..%5Cé%00...",
        "c:[*]": "c%3A[*]",
        f"{'é' * 150}/x": f"{'é' * 50}%~{hashlib.sha256('é'.encode() * 150).hexdigest()[:32]}/x",
    }
    rows = [
        (name, part_no, f"{name} {part_no};".encode())
        for name in escaped_paths
        for part_no in (2, 0, 1)
    ]
    output_dir = tmp_path / "plain files"
    write_files(
        create_df(spark, "name string, part_no int, content binary", rows),
        col("name"),
        str(output_dir),
    )
    actual = {
        str(path.relative_to(output_dir)): path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert actual == {
        path: f"{name} 0;{name} 1;{name} 2;" for name, path in escaped_paths.items()
    }


def test_column_types_are_inferred_from_all_values(spark):
    columns = {
        "whole": (["1", "-9223372036854775808", None], "integer"),
        "too.large": (["1", "9223372036854775808", "2"], "number"),
        "mixed": (["1", "2.5", "-1e3"], "number"),
        "when": (
            ["2024-02-01T01:02:03.456789Z", "2024-02-01 01:02:03", None],
            "timestamp",
        ),
        "no_day": (["2024-02-30T00:00:00Z", None, None], "text"),
        "either": (["2024", "2024-02-01T00:00:00Z", None], "text"),
        "blank": (["1", " ", "2"], "text"),
        "suffix": (["1d", "NaN", "1f"], "text"),
        "absent": ([None, None, None], "text"),
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    raw_df = create_df(spark, schema, zip(*(values for values, _ in columns.values())))
    expected = [
        (name, column_type, 3, values.count(None))
        for name, (values, column_type) in columns.items()
    ]
    assert_rows(profile_columns(raw_df), expected)
    typed_df = with_inferred_types(raw_df)
    assert typed_df.dtypes == list(
        zip(columns, ["bigint", "double", "double", "timestamp", *["string"] * 5])
    )
    assert len(typed_df.collect()) == 3


def test_reads_compressed_and_latin1_text_files(spark, tmp_path):
    (tmp_path / "a.txt.bz2").write_bytes(bz2.compress("déjà\nvu".encode("latin-1")))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"plain\r\n"))
    lines = text_files.read_lines(spark, str(tmp_path), "ISO-8859-1")
    assert_rows(
        lines, [("a.txt.bz2", "déjà"), ("a.txt.bz2", "vu"), ("b.txt.gz", "plain")]
    )


def test_write_ranking_sorts_by_rank(spark, tmp_path):
    ranking = (
        spark.range(500)
        .selectExpr("500 - id AS rank", "concat('w', id) AS word", "id AS n")
        .repartition(5)
    )
    text_files.write_ranking(ranking, "word", "n", str(tmp_path / "ranking"))
    assert read_output_lines(tmp_path / "ranking") == [
        f"w{n}\t{n}" for n in reversed(range(500))
    ]
