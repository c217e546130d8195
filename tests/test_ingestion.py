import bz2
import gzip
import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter

import pytest

from tallyworks.jobs.ingestion import (
    ArchiveIngestion,
    TextIngestion,
    ingest_archives,
    ingest_texts,
)
from tallyworks.plans import downloads as plans
from tallyworks.sources.dataset import read_table
from tests import by_hand
from tests.odd_rows import build_zip
from tests.support import assert_rows, create_df, collect_sorted_rows, utc


def size_and_sha256(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def create_downloads_df(spark, *files):
    """Create a DataFrame of successful downloads from ``(download_id, name, day, body)`` tuples."""
    rows = [
        (download_id, f"http://x.invalid/{name}", utc(2024, 2, day), 200, body)
        for download_id, name, day, body in files
    ]
    return create_df(spark, "downloads", rows)


def snapshot_folder(folder) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def unpacked(medium_dir):
    """Return the latest valid version of each text and archive, decompressed with the standard library."""
    texts, archives = {}, {}
    for download_id, url, _, status, body in sorted(
        by_hand.read_table_rows(medium_dir, "downloads"), key=lambda r: (r[2], r[0])
    ):
        name = url.rsplit("/", 1)[-1].strip(" ")
        stem, _, extension = name.rpartition(".")
        try:
            if status == 200 and body and extension in ("bz2", "gz"):
                texts[stem] = download_id, (
                    bz2 if extension == "bz2" else gzip
                ).decompress(body)
            elif status == 200 and body and extension == "zip":
                archive = zipfile.ZipFile(io.BytesIO(body))
                archives[name.split(".")[0]] = download_id, {
                    e.filename: archive.read(e) for e in archive.infolist()
                }
        except (OSError, EOFError, ValueError, zlib.error, zipfile.BadZipFile):
            continue
    return texts, archives


def decode_with_fallback(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


def test_ingested_texts_match_stdlib(spark, medium_dir, unpacked, tmp_path):
    texts, _ = unpacked
    expected = [
        (name, download_id, *size_and_sha256(content))
        for name, (download_id, content) in texts.items()
    ]
    columns = ["file_name", "download_id", "n_bytes", "sha256"]
    assert_rows(
        plans.ingest_compressed_files(spark, medium_dir, str(tmp_path)).filter(
            "landed"
        )[columns],
        expected,
    )
    assert_rows(plans.stream_ingest_downloads(spark, medium_dir)[columns], expected)
    stored_df = (
        TextIngestion(spark, str(tmp_path))
        .contents.read()
        .select("file_name", "content")
    )
    assert_rows(stored_df, [(name, content) for name, (_, content) in texts.items()])


def test_archive_entries_match_stdlib(spark, medium_dir, unpacked):
    expected = [
        (archive, name, download_id, *size_and_sha256(content))
        for archive, (download_id, entries) in unpacked[1].items()
        for name, content in entries.items()
        if not name.endswith("/")
    ]
    assert_rows(plans.ingest_zip_archives(spark, medium_dir), expected)


def test_lines_and_top_words_match_stdlib(spark, medium_dir, unpacked):
    lines = [
        (name, line_no, line.rstrip("\r\n"))
        for name, (_, content) in unpacked[0].items()
        for line_no, line in enumerate(
            re.findall(
                r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", decode_with_fallback(content)
            ),
            1,
        )
    ]
    assert_rows(plans.decompressed_lines(spark, medium_dir), lines)
    counts = Counter(word for *_, line in lines for word in by_hand.long_words(line))
    assert_rows(
        plans.downloaded_top_words(spark, medium_dir),
        by_hand.rank_by_count(counts)[:20],
    )


def test_reports_status_of_edge_case_downloads(spark, odd_dir):
    report = (
        plans.ingest_compressed_files(spark, odd_dir).orderBy("download_id").collect()
    )
    assert [(row.file_name, row.status, row.landed) for row in report] == [
        ("a.txt", "ok", True),
        ("a.txt", "ok", False),
        ("a.txt", "corrupt", False),
        ("a.txt", "fetch_failed", False),
        ("tie.txt", "ok", False),
        ("tie.txt", "ok", True),
        ("latin.txt", "ok", True),
        ("joined.txt", "ok", True),
        ("empty.txt", "ok", True),
        ("twice.gz", "ok", True),
        ("padded.txt", "corrupt", False),
        ("trailing.txt", "corrupt", False),
        ("wrong.txt", "corrupt", False),
        ("nothing.txt", "corrupt", False),
        ("null.txt", "fetch_failed", False),
        ("silent.txt", "fetch_failed", False),
        ("plain.txt", "no_codec", False),
        ("upper.txt.GZ", "no_codec", False),
    ]
    assert all(
        (row.n_bytes is None) == (row.sha256 is None) == (row.status != "ok")
        for row in report
    )


def test_handles_mixed_line_endings_and_encodings(spark, odd_dir):
    lines_by_file = {
        "a.txt": [
            "Première ligne",
            "second elephant",
            "third",
            "",
            "form\ffeed\u2028kept\x85elephant",
        ],
        "tie.txt": ["greater id"],
        "latin.txt": ["déjà-vu éclairs"],
        "joined.txt": ["two streäms"],
        "twice.gz": [""],
    }
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows(plans.decompressed_lines(spark, odd_dir), expected)
    counts = Counter(word for *_, line in expected for word in by_hand.long_words(line))
    assert_rows(
        plans.downloaded_top_words(spark, odd_dir), by_hand.rank_by_count(counts)
    )


def test_archive_ingestion_prevents_path_traversal(spark, odd_dir, tmp_path):
    destination = str(tmp_path / "destination")
    entries_df = plans.ingest_zip_archives(spark, odd_dir, destination)
    assert_rows(
        entries_df.select("archive", "entry"),
        [("b", "d/x"), ("b", "../up"), ("b", "/abs")],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["destination"]

    ingestion = ArchiveIngestion(spark, destination)
    assert_rows(
        ingestion.contents.read().filter("entry = 'd/x'").select("content"), [(b"2",)]
    )


def test_extracted_files_match_archive_contents(spark, medium_dir, unpacked, tmp_path):
    output_dir = tmp_path / "extracted"
    manifest_df = plans.extracted_archive_files(spark, medium_dir, str(output_dir))
    extracted_files = {
        str(path.relative_to(output_dir)): content
        for path, content in snapshot_folder(tmp_path).items()
    }
    assert_rows(
        manifest_df, [(path, len(content)) for path, content in extracted_files.items()]
    )
    assert {
        path.replace("%", ""): content for path, content in extracted_files.items()
    } == {
        f"{archive}/{name}": content
        for archive, (_, entries) in unpacked[1].items()
        for name, content in entries.items()
        if not name.endswith("/")
    }


def test_reports_status_of_edge_case_archives(spark, odd_dir):
    report = (
        plans.archive_download_outcomes(spark, odd_dir).orderBy("download_id").collect()
    )
    assert [(row.archive, row.status, row.landed) for row in report] == [
        ("b", "ok", False),
        ("b", "ok", True),
        ("b", "corrupt", False),
        ("emptied", "ok", False),
        ("emptied", "ok", True),
        ("flipped", "corrupt", False),
        ("page", "corrupt", False),
        ("failed", "fetch_failed", False),
    ]


@pytest.mark.parametrize("ingest", [ingest_texts, ingest_archives])
def test_ingestion_is_idempotent(spark, odd_dir, tmp_path, ingest):
    downloads_df = read_table(spark, odd_dir, "downloads")
    first_result = collect_sorted_rows(ingest(downloads_df, str(tmp_path)))
    snapshot = snapshot_folder(tmp_path)
    assert (
        collect_sorted_rows(ingest(downloads_df.repartition(3), str(tmp_path)))
        == first_result
    )
    assert snapshot_folder(tmp_path) == snapshot


def test_only_newer_valid_download_overwrites_stored_text(spark, tmp_path):
    first_batch = [
        (download_id, f"{name}.gz", 5, gzip.compress(b"first"))
        for download_id, name in enumerate("abcd")
    ]
    second_batch = [
        (5, "a.bz2", 6, bz2.compress(b"newer")),
        (6, "b.gz", 4, gzip.compress(b"older")),
        (7, "c.gz", 9, b""),
    ]
    ingest_texts(create_downloads_df(spark, *first_batch), str(tmp_path))
    report_df = ingest_texts(
        create_downloads_df(spark, first_batch[3], *second_batch), str(tmp_path)
    )
    assert_rows(
        report_df.filter("landed").select("download_id"), [(5,), (1,), (2,), (3,)]
    )
    assert report_df.count() == 7
    stored_df = (
        TextIngestion(spark, str(tmp_path))
        .contents.read()
        .select("file_name", "content")
    )
    assert_rows(
        stored_df, [("a", b"newer"), ("b", b"first"), ("c", b"first"), ("d", b"first")]
    )


def test_newer_archive_replaces_all_its_entries_and_preserves_other_archives(
    spark, tmp_path
):
    old_zip = build_zip(("x", b"old"), ("y", b"old"))
    initial_df = create_downloads_df(
        spark,
        (1, "a.zip", 1, old_zip),
        (2, "b.zip", 1, old_zip),
        (3, "c.zip", 1, old_zip),
    )
    ingest_archives(initial_df, str(tmp_path))
    updates_df = create_downloads_df(
        spark,
        (4, "a.v2.zip", 2, build_zip(("x", b"new"))),
        (5, "b.zip", 2, build_zip()),
    )
    entries_df = ingest_archives(updates_df, str(tmp_path)).select(
        "archive", "entry", "download_id"
    )
    assert_rows(entries_df, [("a", "x", 4), ("c", "x", 3), ("c", "y", 3)])
