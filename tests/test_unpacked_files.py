"""Tests for unpacking to disk, using synthetic archives, unsafe entry names and corrupt payloads."""

import gzip
import random
from pathlib import Path

from tallyworks.jobs.unpacked_files import UnpackedFolder, fetch_and_unpack
from tallyworks.plans.downloads import refresh_plain_files
from tallyworks.sources.urls import Fetcher
from tests import by_hand
from tests.odd_rows import build_zip
from tests.support import assert_rows, create_df
from tests.test_ingestion import size_and_sha256, create_downloads_df

UNSAFE_ENTRY_NAMES = (
    "notes",
    "notes/first",
    "leaf",
    "./leaf",
    "../../../up",
    "/root",
    "n" * 300,
    "n" * 301,
    "d/" * 3000 + "x",
)


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    file_paths = (
        path
        for path in folder.rglob("*")
        if path.is_file() and "_state" not in path.parts
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def read_current_files(data_dir: str, *tables: str) -> dict[tuple, bytes]:
    files_by_target = {}
    for table in tables:
        for _, url, _, status, body in sorted(
            by_hand.read_table_rows(data_dir, table), key=lambda row: (row[2], row[0])
        ):
            name = url.rsplit("/", 1)[-1].strip(" ")
            if (
                status == 200
                and body
                and (files := by_hand.unpack_body(name, body)) is not None
            ):
                is_archive = name.endswith(".zip")
                files_by_target[
                    (
                        ("archive", name.split(".")[0])
                        if is_archive
                        else ("text", name.rpartition(".")[0])
                    )
                ] = files
    return {
        (*target, entry): content
        for target, files in files_by_target.items()
        for entry, content in files.items()
    }


def test_second_month_refresh_matches_stdlib_reference(spark, medium_dir, tmp_path):
    before = read_current_files(medium_dir, "downloads")
    after = read_current_files(medium_dir, "downloads", "later_downloads")
    expected = [
        (*key, "removed", None, None) for key in before.keys() - after.keys()
    ] + [
        (
            *key,
            {None: "added", content: "unchanged"}.get(before.get(key), "replaced"),
            *size_and_sha256(content),
        )
        for key, content in after.items()
    ]
    assert_rows(refresh_plain_files(spark, medium_dir, str(tmp_path)), expected)
    file_records = (
        UnpackedFolder(spark, str(tmp_path))
        .files.read()
        .filter("change <> 'removed'")
        .collect()
    )
    assert {
        row[:3]: (tmp_path / row.path).read_bytes() for row in file_records
    } == after


def test_refresh_rewrites_only_changed_managed_files_and_never_deletes(spark, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts/mine").write_bytes(b"not the job's")
    old_archive = build_zip(("same", b"1"), ("changed", b"1"), ("notes", b"1"))
    initial_downloads = create_downloads_df(
        spark, (1, "a.zip", 5, old_archive), (2, "mine.gz", 5, gzip.compress(b"text"))
    )
    UnpackedFolder(spark, str(tmp_path)).refresh(initial_downloads)
    original_inode = (tmp_path / "archives/a/same").stat().st_ino

    new_archive = build_zip(("same", b"1"), ("changed", b"2"), ("notes/first", b"2"))
    folder = UnpackedFolder(spark, str(tmp_path))
    later_downloads = create_downloads_df(
        spark, (3, "a.zip", 1, new_archive), (4, "mine.gz", 9, b"x")
    )
    changes = folder.refresh(later_downloads).select("entry", "change")
    expected = {
        "same": "unchanged",
        "changed": "replaced",
        "notes": "removed",
        "notes/first": "added",
        "": "unchanged",
    }
    assert_rows(changes, expected.items())
    assert_rows(
        folder.refresh(later_downloads).groupBy("change").count(), [("unchanged", 4)]
    )
    assert read_files_recursively(tmp_path) == {
        "texts/mine": b"not the job's",
        "texts/mine%file": b"text",
        "archives/a/same": b"1",
        "archives/a/changed": b"2",
        "archives/a/notes": b"1",
        "archives/a/notes%folder/first": b"2",
    }
    assert (tmp_path / "archives/a/same").stat().st_ino == original_inode
    assert_rows(folder.obsolete(), [("archives/a/notes",)])
    assert_rows(
        folder.outcomes.read().filter("status <> 'ok'").select("download_id", "status"),
        [(4, "corrupt")],
    )


def test_urls_are_unpacked_without_collisions_or_path_traversal(spark, tmp_path):
    large_content = random.Random(2).randbytes(12 << 20)
    bodies = {
        "one/same.gz": gzip.compress(large_content, 1),
        "two/same.gz": gzip.compress(b"two"),
        "hostile.zip": build_zip(
            *((name, name.encode()) for name in UNSAFE_ENTRY_NAMES), ("folder/", b"")
        ),
        "cut.gz": gzip.compress(b"cut")[:-1],
        "plain.txt": b"plain",
    }
    for name, body in bodies.items():
        (tmp_path / "served" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "served" / name).write_bytes(body)
    requests = [
        (name, (tmp_path / "served" / name).as_uri())
        for name in [*bodies, "missing.zip"]
    ]
    manifest = create_df(spark, "url string, address string", requests)
    report = fetch_and_unpack(
        manifest, str(tmp_path / "out"), Fetcher(schemes=("file",))
    )

    outcomes = {
        "one/same.gz": ("ok", 1, len(large_content)),
        "two/same.gz": ("ok", 1, 3),
        "hostile.zip": (
            "ok",
            len(UNSAFE_ENTRY_NAMES),
            len("".join(UNSAFE_ENTRY_NAMES)),
        ),
        "cut.gz": ("corrupt", None, None),
        "plain.txt": ("no_codec", None, None),
    }
    expected = [
        (url, status, len(bodies[url]), *sizes)
        for url, (status, *sizes) in outcomes.items()
    ]
    assert_rows(
        report.drop("folder"),
        [*expected, ("missing.zip", "fetch_failed", None, None, None)],
    )
    assert sorted(read_files_recursively(tmp_path / "out").values()) == sorted(
        [large_content, b"two", *map(str.encode, UNSAFE_ENTRY_NAMES)]
    )
    assert (
        read_files_recursively(tmp_path / "served") == bodies
        and len(list(tmp_path.iterdir())) == 2
    )
