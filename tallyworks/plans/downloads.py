"""Plans for the ``downloads`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.ingestion import ArchiveIngestion, ingest_archives, ingest_texts
from tallyworks.jobs.unpacked_files import UnpackedFolder
from tallyworks.operators import words
from tallyworks.operators.downloads import extract_latest_lines
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.streaming.downloads import CurrentFiles
from tallyworks.workspace import new_scratch_path, write_table


def ingest_compressed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the compressed text files and return the status of each download."""
    return ingest_texts(
        read_table(spark, data_dir, "downloads"),
        output or new_scratch_path(spark, "texts"),
    )


def ingest_zip_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ZIP archives and return the entries of their latest versions."""
    return ingest_archives(
        read_table(spark, data_dir, "downloads"),
        output or new_scratch_path(spark, "archives"),
    )


def archive_download_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ZIP archives and return the status of each download, to identify which ones to retry."""
    ingestion = ArchiveIngestion(spark, output or new_scratch_path(spark, "archives"))
    ingestion.land(read_table(spark, data_dir, "downloads"))
    return ingestion.report().select("download_id", "archive", "status", "landed")


def extracted_archive_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the latest version of each ZIP archive into its own directory and list the extracted files."""
    ingestion = ArchiveIngestion(spark, new_scratch_path(spark, "archives"))
    ingestion.land(read_table(spark, data_dir, "downloads"))
    return ingestion.export(output or new_scratch_path(spark, "extracted"))


def refresh_plain_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract ``downloads`` and then ``later_downloads`` into the same directory and return the changes.

    A ``removed`` entry is stale. Its file is left for the directory's owner to delete.
    """
    folder = UnpackedFolder(spark, output or new_scratch_path(spark, "plain-files"))
    folder.refresh(read_table(spark, data_dir, "downloads"))
    return folder.refresh(read_table(spark, data_dir, "later_downloads")).drop("path")


def decompressed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the numbered lines of each text file's latest version to a table and return them."""
    lines = extract_latest_lines(read_table(spark, data_dir, "downloads"))
    return write_table(lines, output or new_scratch_path(spark, "lines"))


def stream_ingest_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all downloads and return the latest version of each text file."""
    job = CurrentFiles(spark, output or new_scratch_path(spark, "streamed-texts"))
    return job.catch_up(stream_table(spark, data_dir, "downloads")).read()


def downloaded_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent long words in the latest text files, read directly from the compressed payloads."""
    lines = extract_latest_lines(read_table(spark, data_dir, "downloads"))
    return words.get_most_frequent(words.count_words(words.extract_long_words(lines)))
