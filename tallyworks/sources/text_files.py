"""Readers and writers for plain text files: lines, word lists, key-value listings and short reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, decode

from tallyworks.sources.filesystem import FileSystem
from tallyworks.workspace import create_local_df


def read_lines(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read a file or directory as ``(file_name, line)`` rows.

    Files ending in ``.bz2`` or ``.gz`` are decompressed automatically. Text is read as UTF-8 unless ``encoding``
    specifies a single-byte character set such as ``ISO-8859-1``.
    """
    line = decode(col("value").cast("binary"), encoding) if encoding else col("value")
    return spark.read.text(path).select("_metadata.file_name", line.alias("line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files in a new directory."""
    lines_df.select("line").write.text(path)


def read_word_lists(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read ``(list_name, word)`` rows from ``list_name=<name>`` partitions whose files have one word per line.

    Lines are split on LF, CR or CRLF unless ``line_end`` specifies a separator.
    """
    if not any(
        name.startswith("list_name=") for name in FileSystem(spark, path).names_in(path)
    ):
        # Spark cannot infer list_name without partition directories, so treat the files as one unnamed list.
        return spark.read.text(path, lineSep=line_end).selectExpr(
            "'' AS list_name", "value AS word"
        )
    word_lists_df = spark.read.schema("word string, list_name string").text(
        path, lineSep=line_end
    )
    # Spark reads an empty partition value as null.
    return word_lists_df.select("list_name", "word").fillna("")


def write_word_lists(word_lists_df: DataFrame, path: str) -> None:
    """Write word lists in the layout that :func:`read_word_lists` expects, with LF after each word."""
    word_lists_df.select("list_name", "word").write.partitionBy("list_name").text(path)


def write_ranking(
    ranked_df: DataFrame, key_col: str, value_col: str, path: str
) -> None:
    """Write ``key<TAB>value`` lines to a new directory. Reading the files in name order gives ``rank`` order."""
    ranked_df.orderBy("rank").select(concat_ws("\t", key_col, value_col)).write.text(
        path
    )


def write_report(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Write a short text report as a single file in a new directory."""
    create_local_df(spark, [{"report": "\n".join(lines)}], "report string").write.text(
        path
    )
