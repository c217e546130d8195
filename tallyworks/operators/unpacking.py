"""Decompress a downloaded body. Content is streamed, so memory use does not grow with the uncompressed size."""

import bz2
import codecs
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

from tallyworks.operators.python_rows import register_module_by_value

READ_BYTES = 1 << 16
PIECE_BYTES = 1 << 20
PART_BYTES = 8 << 20
GZIP_WBITS = 16 + zlib.MAX_WBITS
ZIP_END_SIGNATURE = b"PK\x05\x06"
ZIP_END_BYTES = 22

STREAM_ERRORS = (EOFError, OSError, zlib.error)
# Besides corruption, these cover encrypted entries, unsupported compression methods and undecodable names.
ZIP_ERRORS = (
    *STREAM_ERRORS,
    zipfile.BadZipFile,
    lzma.LZMAError,
    struct.error,
    RuntimeError,
    ValueError,
    OverflowError,
)

# In-memory bytes, or an open file when the size is unbounded.
Body = bytes | BinaryIO
# Returns a new iterator over a file's content chunks on each call.
ContentReader = Callable[[], Iterator[bytes]]


def get_file_readers(body: Body, codec: str) -> dict[str, ContentReader]:
    """Map file names in a valid body to readers. The last duplicate ZIP entry wins; other codecs use the key ``""``."""
    if codec != "zip":
        return {"": partial(inflate, body, codec)}
    archive = zipfile.ZipFile(_rewind_body(body))
    entries = (
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    )
    return {
        entry.orig_filename: partial(_iter_entry_chunks, archive, entry)
        for entry in entries
    }


def passes_integrity_check(body: Body, codec: str) -> bool:
    """Check that the body contains only complete streams or one ZIP file, and decompresses with valid checksums."""
    try:
        return (
            _is_complete_archive(_rewind_body(body))
            if codec == "zip"
            else all(inflate(body, codec))
        )
    except ZIP_ERRORS:
        return False


def inflate(body: Body, codec: str) -> Iterator[bytes]:
    """Yield decompressed chunks from one or more complete ``bz2`` or ``gz`` streams. Raise on any other data."""
    source = _rewind_body(body)
    pending = b""
    while True:
        decompressor = (
            bz2.BZ2Decompressor() if codec == "bz2" else zlib.decompressobj(GZIP_WBITS)
        )
        while not decompressor.eof:
            chunk = decompressor.decompress(pending, PIECE_BYTES)
            pending = getattr(decompressor, "unconsumed_tail", b"")
            if chunk:
                yield chunk
            elif not decompressor.eof and not (
                pending := pending or source.read(READ_BYTES)
            ):
                raise EOFError("The body ends inside a stream.")
        if not (pending := decompressor.unused_data or source.read(READ_BYTES)):
            return


def inspect_text(body: bytes | None, codec: str) -> Iterator[tuple]:
    """Yield ``(n_bytes, sha256, encoding)`` for the content, or all None if the body is missing or corrupt."""
    metadata = (None, None, None)
    if body is not None:
        digest = hashlib.sha256()
        n_bytes = 0
        is_utf8 = True
        decoder = codecs.getincrementaldecoder("utf-8")()
        try:
            for chunk in inflate(body, codec):
                digest.update(chunk)
                n_bytes += len(chunk)
                is_utf8 = is_utf8 and _can_decode(decoder, chunk)
        except STREAM_ERRORS:
            pass
        else:
            metadata = (
                n_bytes,
                digest.hexdigest(),
                "utf-8" if is_utf8 and _can_decode(decoder, b"") else "latin-1",
            )
    yield metadata


def text_parts(body: bytes, codec: str) -> Iterator[tuple]:
    return _iter_parts(inflate(body, codec))


def line_blocks(body: bytes, codec: str, encoding: str) -> Iterator[tuple[int, str]]:
    """Yield ``(first_line_no, block)``, where each block is one or more complete lines joined by newlines."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder(encoding)(), translate=True
    )
    line_no, partial_line = 1, ""
    for chunk in inflate(body, codec):
        block, separator, remainder = decoder.decode(chunk).rpartition("\n")
        if separator:
            yield line_no, partial_line + block
            line_no = line_no + block.count("\n") + 1
            partial_line = ""
        partial_line += remainder
    if last_block := partial_line + decoder.decode(b"", final=True):
        yield line_no, last_block.removesuffix("\n")


def inspect_archive(body: bytes | None) -> Iterator[tuple[bool]]:
    """Yield ``(intact,)``, which is true if the body is a complete ZIP file and every entry can be extracted."""
    yield (body is not None and passes_integrity_check(body, "zip"),)


def archive_parts(body: bytes) -> Iterator[tuple]:
    """Yield an all-None row for the archive itself, then ``(entry, *part)`` rows for the last entry of each name."""
    yield None, None, None, None, None
    for name, reader in get_file_readers(body, "zip").items():
        yield from ((name, *part) for part in _iter_parts(reader()))


def _iter_parts(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield ``(part_no, content, n_bytes, sha256)``. Only the last part has the full content's size and digest."""
    digest = hashlib.sha256()
    n_bytes = 0
    part_no = 0
    part = bytearray()
    for chunk in chunks:
        if len(part) >= PART_BYTES:
            yield part_no, bytes(part), None, None
            part_no, part = part_no + 1, bytearray()
        digest.update(chunk)
        n_bytes += len(chunk)
        part += chunk
    yield part_no, bytes(part), n_bytes, digest.hexdigest()


def _can_decode(decoder: codecs.IncrementalDecoder, piece: bytes) -> bool:
    try:
        decoder.decode(piece, final=not piece)
    except UnicodeDecodeError:
        return False
    return True


def _rewind_body(body: Body) -> BinaryIO:
    source = io.BytesIO(body) if isinstance(body, bytes) else body
    source.seek(0)
    return source


def _is_complete_archive(source: BinaryIO) -> bool:
    """Check that the archive spans the whole file and every entry extracts to its declared size.

    ZIP readers ignore leading and trailing data, so they can mistake a truncated archive for one nested inside it.
    """
    archive = zipfile.ZipFile(source)
    entries = archive.infolist()
    source.seek(-ZIP_END_BYTES - len(archive.comment), io.SEEK_END)
    start = min((entry.header_offset for entry in entries), default=source.tell())
    eocd = source.read(ZIP_END_BYTES)
    if (
        start
        or not eocd.startswith(ZIP_END_SIGNATURE)
        or int.from_bytes(eocd[-2:], "little") != len(archive.comment)
    ):
        return False
    return all(
        sum(map(len, _iter_entry_chunks(archive, entry))) == entry.file_size
        for entry in entries
    )


def _iter_entry_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(entry) as stream:
        while chunk := stream.read(PIECE_BYTES):
            yield chunk


register_module_by_value(__name__)
