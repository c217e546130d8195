"""Tests for URL fetching, using local files and fake responses instead of a server."""

import hashlib
import io
import random
import threading
import time
import urllib.error

from tallyworks.sources.urls import Fetcher, to_downloads, fetch_manifest
from tests.support import assert_rows, create_df


class FakeResponse(io.BytesIO):
    def __init__(self, body: bytes, status: int = 200, announced: int | None = None):
        super().__init__(body)
        self.status = status
        self.headers = {"Content-Length": announced or len(body)}


def test_fetches_distinct_urls_and_records_failures_as_rows(spark, tmp_path):
    (tmp_path / "full.txt").write_bytes(b"content")
    (tmp_path / "empty.txt").write_bytes(b"")
    full_url, empty_url, missing_url = (
        (tmp_path / name).as_uri() for name in ("full.txt", "empty.txt", "missing.txt")
    )
    manifest = create_df(
        spark,
        "url string",
        [
            (url,)
            for url in (
                full_url,
                f" {full_url} ",
                empty_url,
                missing_url,
                "nonsense",
                None,
            )
        ],
    )
    fetched_df = fetch_manifest(
        manifest, str(tmp_path / "fetched"), Fetcher(schemes=("file",))
    )
    assert_rows(
        fetched_df.select("file_name", "status", "content", "n_bytes"),
        [
            ("full.txt", "ok", b"content", 7),
            ("empty.txt", "ok", b"", 0),
            ("missing.txt", "failed", None, None),
            ("nonsense", "failed", None, None),
        ],
    )


def test_file_scheme_is_rejected_by_default(tmp_path):
    (tmp_path / "private").write_bytes(b"private")
    [(_, status, _, content, *_, error)] = Fetcher().fetch_all(
        [("url", (tmp_path / "private").as_uri())]
    )
    assert (status, content, error) == ("failed", None, "scheme not allowed")


def test_large_body_is_stored_in_parts_and_reassembled(spark, tmp_path):
    body = random.Random(1).randbytes(2500)
    (tmp_path / "large").write_bytes(body)
    manifest = create_df(spark, "url string", [((tmp_path / "large").as_uri(),)])
    fetched_df = fetch_manifest(
        manifest, str(tmp_path / "fetched"), Fetcher(schemes=("file",), part_bytes=100)
    )
    assert_rows(
        fetched_df.select("status", "n_bytes", "sha256"),
        [("ok", 2500, hashlib.sha256(body).hexdigest())],
    )
    parts_df = spark.read.parquet(str(tmp_path / "fetched"))
    assert_rows(parts_df.selectExpr("count(*)", "max(length(content))"), [(25, 100)])
    assert_rows(to_downloads(parts_df).select("http_status", "body"), [(200, body)])


def test_failed_requests_do_not_block_other_requests():
    release_event = threading.Event()

    def open_url(address: str, timeout: float) -> FakeResponse:
        name = address.removeprefix("http://")
        if name == "hangs":
            release_event.wait()
        if name == "gone":
            raise urllib.error.HTTPError(address, 404, "Not Found", {}, None)
        responses = {
            "partial": FakeResponse(b"x", 206),
            "cut": FakeResponse(b"x", announced=9),
            "huge": FakeResponse(b"x" * 99),
        }
        return responses.get(name, FakeResponse(b"fine"))

    names = ["hangs", "gone", "partial", "cut", "huge", "good"]
    fetcher = Fetcher(timeout_seconds=1, part_bytes=50, open_url=open_url)
    start_time = time.monotonic()
    results = list(fetcher.fetch_all((name, f"http://{name}") for name in names))
    release_event.set()
    assert time.monotonic() - start_time < 10
    assert [
        (url, status, content) for url, _, _, content, _, _, _, status, _ in results
    ] == [
        ("hangs", None, None),
        ("gone", 404, None),
        ("partial", 206, None),
        ("cut", None, None),
        ("huge", None, b"x" * 50),
        ("huge", 200, b"x" * 49),
        ("good", 200, b"fine"),
    ]
