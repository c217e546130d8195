"""Extract files, archive entries and lines from downloaded response bodies.

Processing takes two passes. The first validates every body and keeps only the metadata needed to select the
latest version of each file. The second decompresses only the selected bodies. Decompressed content is
therefore never shuffled or staged, and each file is extracted once no matter how often it was downloaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from tallyworks.functions.formats import last_url_segment
from tallyworks.operators import unpacking
from tallyworks.operators.python_rows import flat_map_rows
from tallyworks.operators.ranking import newest_per_key
from tallyworks.parallelism import ensure_min_partitions
from tallyworks.workspace import materialize

CODEC_EXTENSION_PATTERN = r"\.(bz2|gz)\z"
VERSION_COLUMNS = ("fetched_at", "download_id")
PART_SCHEMA = "part_no int, content binary, n_bytes bigint, sha256 string"


def compressed_texts(downloads: DataFrame) -> DataFrame:
    """Return the non-ZIP downloads with their ``file_name`` and ``codec`` (empty if unknown)."""
    basename = last_url_segment(col("url"))
    return downloads.filter(~basename.endswith(".zip")).select(
        regexp_replace(basename, CODEC_EXTENSION_PATTERN, "").alias("file_name"),
        *VERSION_COLUMNS,
        regexp_extract(basename, CODEC_EXTENSION_PATTERN, 1).alias("codec"),
        _successful_response_body(),
    )


def zip_archives(downloads: DataFrame) -> DataFrame:
    """Return the ZIP downloads. ``archive`` is the file name up to its first dot."""
    basename = last_url_segment(col("url"))
    return downloads.filter(basename.endswith(".zip")).select(
        substring_index(basename, ".", 1).alias("archive"),
        *VERSION_COLUMNS,
        _successful_response_body(),
    )


def check_texts(texts: DataFrame) -> DataFrame:
    """Validate :func:`compressed_texts` rows, adding a ``status`` and, if ``ok``, the size, checksum and encoding."""
    error_status = when(col("body").isNull(), "fetch_failed").when(
        col("codec") == "", "no_codec"
    )
    candidates = ensure_min_partitions(texts, "download_id").withColumns(
        {"status": error_status, "body": when(error_status.isNull(), col("body"))}
    )
    metadata_schema = "n_bytes bigint, sha256 string, encoding string"
    checked = flat_map_rows(
        candidates, ["body", "codec"], unpacking.inspect_text, metadata_schema
    )
    return checked.withColumn(
        "status", coalesce("status", _integrity_status(col("sha256").isNotNull()))
    )


def check_archives(archives: DataFrame) -> DataFrame:
    """Validate :func:`zip_archives` rows, adding a ``status``."""
    error_status = when(col("body").isNull(), "fetch_failed")
    candidates = ensure_min_partitions(archives, "download_id").withColumn(
        "status", error_status
    )
    checked = flat_map_rows(
        candidates, ["body"], unpacking.inspect_archive, "intact boolean"
    )
    return checked.withColumn(
        "status", coalesce("status", _integrity_status(col("intact")))
    ).drop("intact")


def get_latest_versions(checked: DataFrame, key_col: str) -> DataFrame:
    """Return the latest ``ok`` download per key, so a failed download never replaces a valid one."""
    return newest_per_key(
        checked.filter(col("status") == "ok"), [key_col], VERSION_COLUMNS
    )


def unpack_texts(texts: DataFrame) -> DataFrame:
    """Decompress valid text files into numbered parts. The last part includes the file's size and checksum."""
    return flat_map_rows(texts, ["body", "codec"], unpacking.text_parts, PART_SCHEMA)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract the entries of valid archives in parts. A row with a null ``entry`` represents the archive itself."""
    return flat_map_rows(
        archives, ["body"], unpacking.archive_parts, f"entry string, {PART_SCHEMA}"
    )


def extract_latest_lines(downloads: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, line)`` rows for the latest valid version of each compressed text file.

    A file is decoded as UTF-8 if it is entirely valid UTF-8, and as ISO-8859-1 otherwise.
    """
    texts = compressed_texts(downloads)
    latest_versions = get_latest_versions(check_texts(texts), "file_name").select(
        "download_id", "encoding"
    )
    latest_texts = ensure_min_partitions(texts, "download_id").join(
        materialize(latest_versions, "current-texts"), "download_id"
    )
    blocks = flat_map_rows(
        latest_texts.drop(*VERSION_COLUMNS),
        ["body", "codec", "encoding"],
        unpacking.line_blocks,
        "first bigint, block string",
    )
    lines = blocks.select(
        "file_name", "first", posexplode(split("block", "\n")).alias("offset", "line")
    )
    return lines.select(
        "file_name", (col("first") + col("offset")).alias("line_no"), "line"
    )


def _successful_response_body() -> Column:
    return when(col("http_status") == 200, col("body")).alias("body")


def _integrity_status(is_valid: Column) -> Column:
    return when(is_valid, "ok").otherwise("corrupt")
