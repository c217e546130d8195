"""Read and write RFC 4180 CSV with a header, so that free text round-trips unchanged.

A file with multiline values is not splittable and is read by a single task. The readers detect such files with a
quick pre-scan and split all others. With ``keep_empty``, ``""`` is read as an empty string; an unquoted empty field
is always null.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, lit

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark reads "" as null unless nullValue is set to something else. These code points are Unicode noncharacters.
NULL_SENTINEL = "\uffff\ufffe"


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a new CSV directory, or append to an existing one."""
    writer = df.write.options(**CSV_OPTIONS, timestampFormat=ISO_TIMESTAMP_FORMAT)
    writer.mode("append" if append else "errorifexists").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_empty: bool = False
) -> DataFrame:
    """Read CSV files that match ``schema`` exactly. A header or type mismatch fails the job."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    scans = (
        reader.schema(schema).options(**strict_options).csv(files)
        for reader, files in _group_files_by_layout(spark, path, keep_empty)
    )
    return reduce(DataFrame.union, scans, spark.read.schema(schema).csv([]))


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Read all columns as strings and union the files by header name, filling missing columns with null.

    Raises ``ValueError`` if a file lacks any of ``required_cols``. Column names are compared case-insensitively.
    """
    combined_df = None
    for reader, files in _group_files_by_layout(spark, path, keep_empty):
        raw_df = reader.csv(files)
        if missing_cols := [
            name
            for name in required_cols
            if name.lower() not in map(str.lower, raw_df.columns)
        ]:
            raise ValueError(
                f"{files[0]} lacks the columns {missing_cols}; its header names {raw_df.columns}."
            )
        combined_df = (
            raw_df
            if combined_df is None
            else combined_df.unionByName(raw_df, allowMissingColumns=True)
        )
    empty_df = spark.range(0).select(
        *(lit(None).cast("string").alias(name) for name in required_cols)
    )
    return empty_df if combined_df is None else combined_df


def _group_files_by_layout(
    spark: SparkSession, path: str, keep_empty: bool
) -> Iterator[tuple[DataFrameReader, list[str]]]:
    """Group non-blank files by header and presence of multiline values, and yield a reader and paths per group."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS early",
        "value",
        "monotonically_increasing_id() AS at",
    )
    file_layouts = (
        lines.filter("trim(value) <> ''")
        .groupBy("file_path")
        .agg(
            expr("min_by(xxhash64(value), at) FILTER (WHERE early) AS header"),
            expr(
                """bool_or((octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1) AS multi_line"""
            ),
        )
    )
    # Collecting is safe here: Spark already keeps a scan's file listing on the driver.
    paths_by_layout: dict[tuple[int, bool], list[str]] = {}
    for file_path, header_hash, multi_line in sorted(file_layouts.collect()):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
        paths_by_layout.setdefault((header_hash, multi_line), []).append(escaped_path)
    for (_, multi_line), paths in paths_by_layout.items():
        options = {
            **CSV_OPTIONS,
            "multiLine": multi_line,
            "nullValue": NULL_SENTINEL if keep_empty else "",
        }
        yield spark.read.options(**options), (
            paths if len(paths_by_layout) > 1 else [path]
        )
