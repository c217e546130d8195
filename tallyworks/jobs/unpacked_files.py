"""Jobs that extract stored downloads, or content fetched directly from URLs, to regular files.

Each response body is extracted and written by the same task, so decompressed data is never shuffled.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, struct

from tallyworks.operators import downloads as ops
from tallyworks.operators.python_rows import (
    flat_map_rows,
    map_partition_tuples,
    register_module_by_value,
)
from tallyworks.operators.ranking import newest_per_key
from tallyworks.operators.unpacking import get_file_readers, passes_integrity_check
from tallyworks.parallelism import ensure_min_partitions
from tallyworks.sources.filesystem import FileSystem
from tallyworks.sources.plain_files import (
    TaskFolder,
    sanitize_path,
    compute_size_and_sha256,
    resolve_entry_paths,
)
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    partition_by_hash,
)
from tallyworks.sources.urls import Fetcher, FetchError, deduplicate_requests
from tallyworks.workspace import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
    write_table,
)

CODECS = ("bz2", "gz", "zip")
IN_MEMORY_BYTES = 8 << 20
TARGET_KEYS = ["kind", "target"]
FILE_SCHEMA = "entry string, change string, n_bytes bigint, sha256 string, path string"


class UnpackedFolder:
    """Incrementally updates ``texts/<name>`` and ``archives/<name>/<entry>`` in a destination folder.

    State tables under ``_state`` track the managed files and the status of every download. Only managed files
    are overwritten; all others are left untouched. Files are never deleted: one that is missing from a new
    version of its archive is marked as removed and listed by :meth:`obsolete` for the folder's owner to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self._uri = FileSystem(spark, destination).uri_of(destination)
        partitioning = partition_by_hash("target", n_buckets=n_buckets)
        self.files = KeyedTable(
            spark,
            f"{destination}/_state/files",
            f"kind string, target string, {FILE_SCHEMA}, run bigint",
            lambda df: newest_per_key(df, [*TARGET_KEYS, "entry"], ["run"]),
            partitioning,
        )
        schema = "kind string, target string, fetched_at timestamp, download_id bigint, status string"
        self.outcomes = KeyedTable(
            spark,
            f"{destination}/_state/outcomes",
            schema,
            lambda df: df.distinct(),
            partitioning,
        )

    def refresh(self, downloads: DataFrame) -> DataFrame:
        """Extract the latest valid download of each text and archive, overwriting any previous version.

        Returns ``(kind, target, entry, change, n_bytes, sha256, path)`` for every file that is current before or
        after the refresh. ``change`` is ``added``, ``replaced``, ``unchanged`` or ``removed``.
        """
        bodies = _select_texts_and_archives(downloads)
        checked = materialize(
            flat_map_rows(
                bodies, ["body", "codec"], _check_download_status, "status string"
            ),
            "checked",
        )
        latest_valid = materialize(
            newest_per_key(
                checked.filter("status = 'ok'"), TARGET_KEYS, ops.VERSION_COLUMNS
            ),
            "winners",
        )
        previous_files = self.files.read()
        load = self.files.next_load()

        affected_files = self.files.read(self.files.partitions_of(latest_valid)).join(
            latest_valid, TARGET_KEYS, "left_semi"
        )
        known_files = affected_files.groupBy(*TARGET_KEYS).agg(
            collect_list(struct("entry", "sha256", "path")).alias("known")
        )
        to_refresh = bodies.join(latest_valid, "download_id", "left_semi").join(
            known_files, TARGET_KEYS, "left"
        )
        uri = self._uri

        def refresh_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            folder = TaskFolder(uri)
            return (
                row[:2] + file_row
                for row in rows
                for file_row in _refresh_target(folder, *row)
            )

        schema = f"kind string, target string, {FILE_SCHEMA}"
        refreshed = map_partition_tuples(
            to_refresh.select(*TARGET_KEYS, "body", "codec", "known"),
            refresh_partition,
            schema,
        )
        changes = materialize(refreshed, "changes")
        self.files.merge(changes.withColumn("run", lit(load.sequence)), load)
        self.outcomes.merge(checked, self.outcomes.next_load())
        unaffected_files = previous_files.filter("change <> 'removed'").join(
            latest_valid, TARGET_KEYS, "left_anti"
        )
        return changes.unionByName(
            unaffected_files.withColumn("change", lit("unchanged")).drop("run")
        )

    def obsolete(self) -> DataFrame:
        """Return the relative ``path`` of each previously extracted file that is no longer in a current archive."""
        return self.files.read().filter("change = 'removed'").select("path")


def fetch_and_unpack(
    manifest: DataFrame, destination: str, fetcher: Fetcher = Fetcher()
) -> DataFrame:
    """Fetch each distinct ``url`` and extract it to ``<destination>/<URL digest>/``, with no size limit.

    Returns ``(url, status, n_fetched, n_files, n_bytes, folder)``. The status is ``fetch_failed``, ``no_codec``,
    ``corrupt`` or ``ok``; only ``ok`` produces output files. Response bodies are streamed through the shared
    scratch folder, which is cleaned up afterwards.
    """
    spark = manifest.sparkSession
    destination_uri = FileSystem(spark, destination).uri_of(destination)
    report_path = new_scratch_path(spark, "unpacked-urls")
    with short_lived_scratch():
        staging_path = new_scratch_path(spark, "bodies")
        staging_uri = FileSystem(spark, staging_path).uri_of(staging_path)

        def unpack_partition(requests: Iterator[tuple]) -> Iterator[tuple]:
            staging = TaskFolder(staging_uri)
            folder = TaskFolder(destination_uri)
            return (
                (url, *_unpack_download(url, chunks, staging, folder))
                for url, chunks in fetcher.bodies(requests)
            )

        schema = "url string, status string, n_fetched bigint, n_files bigint, n_bytes bigint, folder string"
        return write_table(
            map_partition_tuples(
                deduplicate_requests(manifest), unpack_partition, schema
            ),
            report_path,
        )


def _select_texts_and_archives(downloads: DataFrame) -> DataFrame:
    columns = (*ops.VERSION_COLUMNS, "body")
    texts = ops.compressed_texts(downloads).selectExpr(
        "'text' AS kind", "file_name AS target", *columns, "codec"
    )
    archives = ops.zip_archives(downloads).selectExpr(
        "'archive'", "archive", *columns, "'zip'"
    )
    return ensure_min_partitions(texts.union(archives), "download_id")


def _check_download_status(body: bytes | None, codec: str) -> Iterator[tuple[str]]:
    if body is None or not codec:
        yield ("fetch_failed" if body is None else "no_codec",)
    else:
        yield ("ok" if passes_integrity_check(body, codec) else "corrupt",)


def _resolve_output_paths(
    target: str, codec: str, entries: list[str]
) -> dict[str, str]:
    """Map entries to relative output paths: ``<target>`` for a text, ``<target>/<entry>`` for an archive entry."""
    if codec != "zip":
        return {"": sanitize_path(target)}
    return {
        entry: f"{sanitize_path(target)}/{path}"
        for entry, path in resolve_entry_paths(entries).items()
    }


def _refresh_target(
    folder: TaskFolder,
    kind: str,
    target: str,
    body: bytes,
    codec: str,
    known_files: list[dict] | None,
) -> Iterator[tuple]:
    """Extract one target and yield ``FILE_SCHEMA`` rows. Idempotent: only missing or changed files are written."""
    previous_by_entry = {file["entry"]: file for file in known_files or ()}
    readers = get_file_readers(body, codec)
    for entry, relative_path in _resolve_output_paths(
        target, codec, list(readers)
    ).items():
        _, digest = fingerprint = compute_size_and_sha256(readers[entry]())
        previous = previous_by_entry.pop(entry, {})
        path = previous.get("path") or folder.free_path(
            f"{kind}s/{relative_path}", fingerprint
        )
        if not folder.holds(path, fingerprint):
            folder.write(path, readers[entry]())
        change = {None: "added", digest: "unchanged"}.get(
            previous.get("sha256"), "replaced"
        )
        yield entry, change, *fingerprint, path
    yield from (
        (entry, "removed", None, None, file["path"])
        for entry, file in previous_by_entry.items()
        if file["sha256"]
    )


def _unpack_download(
    url: str, chunks: Iterator[bytes], staging: TaskFolder, destination: TaskFolder
) -> tuple:
    digest = hashlib.sha256(url.encode()).hexdigest()
    digest_path = f"{digest[:2]}/{digest[2:32]}"
    file_name = url.rpartition("/")[2]
    stem, dot, codec = file_name.rpartition(".")
    try:
        n_fetched = staging.write(digest_path, chunks)
    except FetchError:
        return "fetch_failed", None, None, None, None
    if not dot or codec not in CODECS:
        return "no_codec", n_fetched, None, None, None
    with staging.open(digest_path) as stream:
        body = stream.read() if n_fetched <= IN_MEMORY_BYTES else stream
        if not passes_integrity_check(body, codec):
            return "corrupt", n_fetched, None, None, None
        readers = get_file_readers(body, codec)
        paths = _resolve_output_paths(stem, codec, list(readers))
        n_bytes = sum(
            destination.write(f"{digest_path}/{paths[entry]}", reader())
            for entry, reader in readers.items()
        )
    return "ok", n_fetched, len(readers), n_bytes, digest_path


register_module_by_value(__name__)
