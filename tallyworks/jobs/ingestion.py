"""Ingest downloads as decompressed files and extracted archive entries.

Each destination has two tables. ``contents`` stores the latest version of each file or archive in chunks
of a few megabytes, and ``outcomes`` records the status of every download. Names are stored as column values,
so an entry named ``../x`` cannot cause path traversal and many small files do not exhaust inodes. Use
``export`` for tools that need regular files.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, struct, xxhash64

from tallyworks.operators import downloads as ops
from tallyworks.sources.plain_files import write_files
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    LoadId,
    KeyedTable,
    partition_by_hash,
)
from tallyworks.workspace import cached, materialize, short_lived_scratch

VERSION_SCHEMA = "fetched_at timestamp, download_id bigint"


class BaseIngestion(ABC):
    """Base class for text and archive ingestion. ``name`` is the key column for content upserts."""

    name: str
    content_columns: str
    outcome_columns: str

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self._identity = [self.name, *ops.VERSION_COLUMNS]

        def build_table(table_name: str, columns: str) -> KeyedTable:
            schema = f"{self.name} string, {VERSION_SCHEMA}, {columns}"
            partitioning = partition_by_hash(self.name, n_buckets=n_buckets)
            return KeyedTable(
                spark,
                f"{destination}/{table_name}",
                schema,
                lambda df: df.distinct(),
                partitioning,
            )

        self.contents = build_table("contents", self.content_columns)
        self.outcomes = build_table("outcomes", self.outcome_columns)

    def land(self, downloads: DataFrame, load_id: LoadId | None = None) -> None:
        """Upsert content for each key with a newer valid version in ``downloads``, and record all outcomes."""
        payloads = self._select(downloads)
        load_id = load_id or self._named_by_content(payloads)
        if self.outcomes.holds(load_id):
            return
        with short_lived_scratch(), cached(self._check(payloads)) as outcomes:
            candidates = materialize(
                ops.get_latest_versions(outcomes, self.name).select(*self._identity),
                "offered",
            )
            self._store_newer(payloads, candidates, load_id)
            self.outcomes.merge(outcomes, load_id)

    def report(self) -> DataFrame:
        """Return the outcome of every download so far. ``landed`` flags those whose content is currently stored."""
        stored_versions = (
            self.contents.read()
            .select(*self._identity, lit(True).alias("landed"))
            .distinct()
        )
        return (
            self.outcomes.read()
            .join(stored_versions, self._identity, "left")
            .fillna({"landed": False})
        )

    def listing(self) -> DataFrame:
        """Return one metadata row per stored file or entry, with its download, size and digest but no content."""
        return (
            self.contents.read()
            .filter(col("sha256").isNotNull())
            .drop("part_no", "content")
        )

    @abstractmethod
    def export(self, output_path: str) -> DataFrame:
        """Export the stored contents as regular files to a new directory, and return their paths and sizes."""

    @abstractmethod
    def _select(self, downloads: DataFrame) -> DataFrame:
        """Select the downloads of the supported type, with their name and payload."""

    @abstractmethod
    def _check(self, payloads: DataFrame) -> DataFrame:
        """Validate the payloads and return rows for the ``outcomes`` table."""

    @abstractmethod
    def _unpack(self, payloads: DataFrame) -> DataFrame:
        """Unpack the payloads into rows for the ``contents`` table."""

    def _store_newer(
        self, payloads: DataFrame, candidates: DataFrame, load_id: LoadId
    ) -> None:
        """Unpack candidates that are new or supersede the stored version, and rewrite the affected partitions."""
        existing_rows = self.contents.read(self.contents.partitions_of(candidates))
        stored_versions = existing_rows.select(
            self.name, struct(*ops.VERSION_COLUMNS).alias("holder")
        ).distinct()
        is_newer = col("holder").isNull() | (
            col("holder") < struct(*ops.VERSION_COLUMNS)
        )
        upserts = materialize(
            candidates.join(stored_versions, self.name, "left").filter(is_newer),
            "winners",
        )

        affected_partitions = self.contents.partitions_of(upserts)
        unchanged_rows = self.contents.read(affected_partitions).join(
            upserts, self.name, "left_anti"
        )
        new_payloads = self.contents.clustered(
            payloads.join(upserts, "download_id", "left_semi")
        )
        self.contents.replace(
            affected_partitions,
            self._unpack(new_payloads).unionByName(unchanged_rows),
            load_id,
        )

    def _named_by_content(self, payloads: DataFrame) -> LoadId:
        n_downloads, checksum = payloads.agg(
            count("*"), bit_xor(xxhash64(*self._identity))
        ).first()
        return LoadId(f"{n_downloads} downloads, checksum {checksum}")


class TextIngestion(BaseIngestion):
    """Decompress and ingest ``.bz2`` and ``.gz`` downloads, keyed by ``file_name``."""

    name = "file_name"
    content_columns = ops.PART_SCHEMA
    outcome_columns = "status string, n_bytes bigint, sha256 string, encoding string"
    _select = staticmethod(ops.compressed_texts)
    _check = staticmethod(ops.check_texts)
    _unpack = staticmethod(ops.unpack_texts)

    def export(self, output_path: str) -> DataFrame:
        return write_files(self.contents.read(), col("file_name"), output_path)


class ArchiveIngestion(BaseIngestion):
    """Ingest the entries of ZIP downloads, keyed by ``archive``. A new version replaces all previous entries."""

    name = "archive"
    content_columns = f"entry string, {ops.PART_SCHEMA}"
    outcome_columns = "status string"
    _select = staticmethod(ops.zip_archives)
    _check = staticmethod(ops.check_archives)
    _unpack = staticmethod(ops.unpack_archives)

    def export(self, output_path: str) -> DataFrame:
        parts = self.contents.read().filter(col("entry").isNotNull())
        return write_files(parts, concat_ws("/", "archive", "entry"), output_path)


def ingest_texts(
    downloads: DataFrame, destination: str, n_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Ingest the compressed texts in ``downloads`` and return each download's outcome. Reruns are idempotent."""
    ingestion = TextIngestion(downloads.sparkSession, destination, n_buckets)
    ingestion.land(downloads)
    return ingestion.report().select(
        "download_id", "file_name", "status", "n_bytes", "sha256", "landed"
    )


def ingest_archives(
    downloads: DataFrame, destination: str, n_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Ingest the ZIP archives in ``downloads`` and list the stored entries. Reruns are idempotent."""
    ingestion = ArchiveIngestion(downloads.sparkSession, destination, n_buckets)
    ingestion.land(downloads)
    return ingestion.listing().select(
        "archive", "entry", "download_id", "n_bytes", "sha256"
    )
