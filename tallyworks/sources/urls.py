"""Fetch a table of URLs on the executors."""

import hashlib
import http.client
import queue
import threading
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    substring_index,
    trim,
    xxhash64,
)

from tallyworks.operators.python_rows import (
    map_partition_tuples,
    register_module_by_value,
)
from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.workspace import write_table

RESPONSE_SCHEMA = (
    "url string, status string, part_no int, content binary, n_bytes bigint, sha256 string, "
    "fetched_at timestamp, http_status int, error string"
)
READ_BYTES = 1 << 20
MAX_PREFETCH_CHUNKS = 8


class FetchError(Exception):
    def __init__(self, reason: str, http_status: int | None = None):
        super().__init__(reason)
        self.http_status = http_status


@dataclass(frozen=True)
class Fetcher:
    """Downloads URLs within a Spark task. Add ``file`` to ``schemes`` only if the manifest is trusted.

    ``timeout_seconds`` applies per megabyte, so slow downloads time out but large ones do not.
    """

    schemes: tuple[str, ...] = ("http", "https")
    timeout_seconds: float = 300.0
    part_bytes: int = 32 << 20
    connections: int = 4
    open_url: Callable = urllib.request.urlopen

    def bodies(
        self, requests: Iterable[tuple[str, str]]
    ) -> Iterator[tuple[str, Iterator[bytes]]]:
        """Yield ``(url, chunks)`` for each ``(url, address)``. Iterating the chunks may raise :class:`FetchError`.

        Up to ``connections`` requests run concurrently, each prefetching a bounded number of chunks.
        """
        in_flight: deque[tuple[str, Iterator[bytes]]] = deque()
        for url, address in requests:
            in_flight.append((url, self._begin(address)))
            if len(in_flight) >= self.connections:
                yield in_flight.popleft()
        yield from in_flight

    def fetch_all(self, requests: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        """Yield ``RESPONSE_SCHEMA`` rows, streaming each body in parts. A URL's last row has its final status."""
        for url, chunks in self.bodies(requests):
            digest = hashlib.sha256()
            n_bytes = 0
            part_no = 0
            buffer = bytearray()
            try:
                for chunk in chunks:
                    digest.update(chunk)
                    n_bytes += len(chunk)
                    buffer += chunk
                    while len(buffer) > self.part_bytes:
                        yield url, "part", part_no, bytes(
                            buffer[: self.part_bytes]
                        ), None, None, None, None, None
                        part_no, buffer = part_no + 1, buffer[self.part_bytes :]
            except FetchError as error:
                yield url, "failed", None, None, None, None, datetime.now(
                    UTC
                ), error.http_status, str(error)
            else:
                yield url, "ok", part_no, bytes(
                    buffer
                ), n_bytes, digest.hexdigest(), datetime.now(UTC), 200, None

    def _begin(self, address: str) -> Iterator[bytes]:
        """Start a request on its own daemon thread, so it can be abandoned if it hangs at any stage."""
        chunk_queue: queue.Queue[bytes | FetchError] = queue.Queue(MAX_PREFETCH_CHUNKS)
        cancelled = threading.Event()

        def produce_chunks() -> None:
            for chunk in self._read(address):
                chunk_queue.put(chunk)
                if cancelled.is_set():
                    return

        def consume_chunks() -> Iterator[bytes]:
            try:
                while chunk := chunk_queue.get(timeout=self.timeout_seconds):
                    if isinstance(chunk, FetchError):
                        raise chunk
                    yield chunk
            except queue.Empty:
                cancelled.set()
                raise FetchError("timed out") from None

        threading.Thread(target=produce_chunks, daemon=True).start()
        return consume_chunks()

    def _read(self, address: str) -> Iterator[bytes | FetchError]:
        """Yield body chunks, ending with an empty sentinel on success or a :class:`FetchError` on failure."""
        try:
            if urllib.parse.urlsplit(address).scheme not in self.schemes:
                raise FetchError("scheme not allowed")
            with self.open_url(address, timeout=self.timeout_seconds) as response:
                if response.status not in (None, 200):
                    raise FetchError("unexpected reply", response.status)
                remaining_bytes = int(response.headers.get("Content-Length", 0))
                while chunk := response.read(READ_BYTES):
                    remaining_bytes -= len(chunk)
                    yield chunk
                yield FetchError("cut off") if remaining_bytes > 0 else b""
        except FetchError as error:
            yield error
        except urllib.error.HTTPError as error:
            yield FetchError(str(error), error.code)
        except (OSError, ValueError, http.client.HTTPException) as error:
            yield FetchError(str(error))


def deduplicate_requests(manifest_df: DataFrame) -> DataFrame:
    """Return one ``(url, address)`` row per distinct trimmed ``url``, repartitioned by URL hash.

    An optional ``address`` column specifies a mirror to fetch instead of the URL.
    """
    address = col("address") if "address" in manifest_df.columns else trim("url")
    return (
        manifest_df.filter(col("url").isNotNull())
        .groupBy(trim("url").alias("url"))
        .agg(F.min(address).alias("address"))
        .repartition(get_shuffle_partitions(manifest_df.sparkSession), xxhash64("url"))
    )


def fetch_manifest(
    manifest_df: DataFrame, output_path: str, fetcher: Fetcher = Fetcher()
) -> DataFrame:
    """Fetch the URLs from :func:`deduplicate_requests` and write ``url, file_name, status, content`` to a new table.

    Returns the final row for each URL: ``ok`` with the size and digest, or ``failed`` with an ``error``.
    To support bodies of any size, every part but the last is stored in a separate row with status ``part``.
    """
    responses_df = map_partition_tuples(
        deduplicate_requests(manifest_df), fetcher.fetch_all, RESPONSE_SCHEMA
    )
    output_df = responses_df.select(
        "url",
        substring_index("url", "/", -1).alias("file_name"),
        *responses_df.columns[1:],
    )
    return write_table(output_df, output_path).filter("status <> 'part'")


def to_downloads(responses_df: DataFrame) -> DataFrame:
    """Reassemble the table written by :func:`fetch_manifest` into one row per body, in the ingestion jobs' schema."""
    sorted_parts = sort_array(collect_list(struct("part_no", "content"))).getField(
        "content"
    )
    body_prefix = concat_ws("", sorted_parts.cast("array<string>")).cast("binary")
    prefixes_df = (
        responses_df.filter("status = 'part'")
        .groupBy("url")
        .agg(body_prefix.alias("beginning"))
    )
    final_rows_df = responses_df.filter("status <> 'part'").join(
        prefixes_df, "url", "left"
    )
    return _add_download_id(
        final_rows_df.withColumn(
            "body", concat(coalesce("beginning", lit(b"")), "content")
        )
    )


def read_files_as_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read existing files as download records, using each file's modification time as ``fetched_at``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return _add_download_id(
        files_df.selectExpr(
            "path AS url",
            "modificationTime AS fetched_at",
            "200 AS http_status",
            "content AS body",
        )
    )


def _add_download_id(downloads_df: DataFrame) -> DataFrame:
    download_id = xxhash64("url", "fetched_at").alias("download_id")
    return downloads_df.select(download_id, "url", "fetched_at", "http_status", "body")


register_module_by_value(__name__)
