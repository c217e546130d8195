"""Write binary content to plain files from the executors, sanitizing untrusted file names.

The output directory can be on any file system that PyArrow can access from the executors.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyworks.operators.python_rows import (
    map_partition_tuples,
    register_module_by_value,
)
from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.sources.filesystem import FileSystem
from tallyworks.workspace import materialize

MAX_SEGMENT_BYTES = 200
MAX_PATH_BYTES = 700
READ_BYTES = 1 << 20
# Suffixes that resolve path conflicts. An escaped name can never end with either of them.
FILE_MARK, FOLDER_MARK = "%file", "%folder"


def sanitize_path(name: str) -> str:
    """Convert a name to a valid relative path that is safe from path traversal. Distinct names get distinct paths.

    ``%``, ``:``, backslash and control characters are percent-encoded. Empty, ``.`` and ``..`` segments are prefixed
    with ``%``, so ``../x`` becomes ``%../x``. Overlong segments and paths are truncated and suffixed with a hash.
    """
    escaped = re.sub(r"[%:\\\x00-\x1F]", lambda match: f"%{ord(match[0]):02X}", name)
    segments = (
        f"%{segment}" if segment in ("", ".", "..") else segment
        for segment in escaped.split("/")
    )
    path = "/".join(
        _truncate_with_hash(segment, MAX_SEGMENT_BYTES) for segment in segments
    )
    return _truncate_with_hash(path, MAX_PATH_BYTES)


def resolve_entry_paths(names: Collection[str]) -> dict[str, str]:
    """Map archive entry names to paths with :func:`sanitize_path`, suffixing any that conflict with a directory."""
    paths = {name: sanitize_path(name) for name in names}
    parent_dirs = {
        path[: slash.start()]
        for path in paths.values()
        for slash in re.finditer("/", path)
    }
    return {
        name: path + FILE_MARK if path in parent_dirs else path
        for name, path in paths.items()
    }


def compute_size_and_sha256(chunks: Iterable[bytes]) -> tuple[int, str]:
    """Return the total size in bytes and the SHA-256 hex digest of the chunks."""
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        n_bytes += len(chunk)
    return n_bytes, digest.hexdigest()


class TaskFolder:
    """Executor-side access to a directory. All paths are relative to that directory."""

    def __init__(self, uri: str):
        self._storage, self._root = arrow_fs.FileSystem.from_uri(uri)

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Stream chunks to a file and return its size. The file is staged and then renamed, so task retries are safe."""
        staging_path = f"{self._root}/.{uuid.uuid4().hex}.draft"
        target_path = f"{self._root}/{path}"
        self._storage.create_dir(posixpath.dirname(target_path))
        stream = self._storage.open_output_stream(staging_path)
        try:
            with stream:
                n_bytes = sum(map(stream.write, chunks))
            self._storage.move(staging_path, target_path)
        except BaseException:
            self._storage.delete_file(staging_path)
            raise
        return n_bytes

    def open(self, path: str) -> pa.NativeFile:
        return self._storage.open_input_file(f"{self._root}/{path}")

    def holds(self, path: str, fingerprint: tuple[int, str]) -> bool:
        """Return whether the file at ``path`` matches the ``(size, sha256)`` fingerprint."""
        file_info = self._storage.get_file_info(f"{self._root}/{path}")
        if not file_info.is_file or file_info.size != fingerprint[0]:
            return False
        with self.open(path) as stream:
            return (
                compute_size_and_sha256(iter(lambda: stream.read(READ_BYTES), b""))
                == fingerprint
            )

    def free_path(self, path: str, fingerprint: tuple[int, str]) -> str:
        """Return ``path`` with conflicting segments suffixed. A file matching ``fingerprint`` is not a conflict."""
        *segments, name = path.split("/")
        parent = ""
        for segment in segments:
            while self._type_of(parent + segment) == arrow_fs.FileType.File:
                segment += FOLDER_MARK
            parent += f"{segment}/"
        while self._type_of(
            parent + name
        ) != arrow_fs.FileType.NotFound and not self.holds(parent + name, fingerprint):
            name += FILE_MARK
        return parent + name

    def _type_of(self, path: str) -> arrow_fs.FileType:
        return self._storage.get_file_info(f"{self._root}/{path}").type


def write_files(parts_df: DataFrame, name_col: Column, output_dir: str) -> DataFrame:
    """Concatenate ``content`` in ``part_no`` order into one file per ``name_col`` value, in a new directory.

    Returns the relative ``path`` and the ``n_bytes`` of every file written.
    """
    spark = parts_df.sparkSession
    fs = FileSystem(spark, output_dir)
    fs.create_folder(output_dir)
    uri = fs.uri_of(output_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        destination = TaskFolder(uri)
        for (raw_name, suffix), file_parts in groupby(rows, key=itemgetter(0, 1)):
            path = sanitize_path(raw_name) + (suffix or "")
            yield path, destination.write(path, map(itemgetter(2), file_parts))

    marked_df = _mark_path_conflicts(
        parts_df.select(name_col.alias("name"), "part_no", "content")
    )
    sorted_df = marked_df.repartition(
        get_shuffle_partitions(spark), "name"
    ).sortWithinPartitions("name", "part_no")
    written_df = map_partition_tuples(
        sorted_df.select("name", "mark", "content"),
        write_partition,
        "path string, n_bytes bigint",
    )
    return materialize(written_df, "written-files")


def _mark_path_conflicts(parts_df: DataFrame) -> DataFrame:
    """Add a ``mark`` suffix column, set where a ``name`` is also a parent directory, as with ``a`` and ``a/b``."""
    prefixes_expr = "transform(split(name, '/'), (segment, depth) -> substring_index(name, '/', depth))"
    parent_dirs_df = parts_df.selectExpr(
        f"explode(slice({prefixes_expr}, 2, length(name))) AS name"
    ).distinct()
    conflicts_df = materialize(
        parent_dirs_df.intersect(parts_df.select("name")).withColumn(
            "mark", lit(FILE_MARK)
        ),
        "clashes",
    )
    return parts_df.join(conflicts_df, "name", "left")


def _truncate_with_hash(text: str, max_bytes: int) -> str:
    encoded = text.encode()
    if len(encoded) <= max_bytes:
        return text
    return f"{encoded[: MAX_SEGMENT_BYTES // 2].decode(errors='ignore')}%~{hashlib.sha256(encoded).hexdigest()[:32]}"


register_module_by_value(__name__)
