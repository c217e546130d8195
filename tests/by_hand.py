"""Pure Python reference implementations of the jobs, written for clarity and suitable only for small inputs."""

import bz2
import io
import re
import string
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq

from tallyworks.operators.words import LONG_STOP_WORDS
from tallyworks.sources.dataset import table_path

WHITESPACE = " \t\n\v\f\r"


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def split_at(text: str, separators: str) -> list[str]:
    return re.split(f"[{re.escape(separators)}]", text)


def split_without_trailing(text: str, separators: str) -> list[str]:
    tokens = split_at(text, separators)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def long_words(line: str) -> list[str]:
    tokens = split_at(line.lower(), " \t\r\n\f_|$#<>^=[]*/\\,;.-:()?!\"'")
    return [word for word in tokens if len(word) >= 6 and word not in LONG_STOP_WORDS]


def without_punctuation(text: str) -> str:
    return "".join(char for char in text if char not in string.punctuation)


def plain_words(text: str) -> list[str]:
    return [word for word in text.lower().split(" ") if re.fullmatch("[a-z]+", word)]


def letter_terms(text: str) -> list[str]:
    return [
        token
        for token in split_at(text.lower(), WHITESPACE)
        if len(token) >= 4 and token.isalpha()
    ]


def sentences(text: str) -> list[str]:
    trimmed = (
        segment.strip(WHITESPACE) for segment in re.findall("[^.!?]+[.!?]*", text)
    )
    return [sentence for sentence in trimmed if sentence]


def read_word_sets(data_dir: str) -> dict[str, set[str]]:
    word_sets = defaultdict(set)
    for list_name, word in read_table_rows(data_dir, "word_lists"):
        word_sets[list_name].add(word)
    return word_sets


def compute_polarity(text: str, word_sets: dict[str, set[str]]) -> int:
    words = plain_words(without_punctuation(text))
    return sum(
        1 if word in word_sets["positive"] else -(word in word_sets["negative"])
        for word in words
    )


def rank_by_count(counts: Counter) -> list[tuple]:
    """Return ``(rank, key, n)`` tuples ordered by descending count, then by key."""
    sorted_counts = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    return [(rank, key, n) for rank, (key, n) in enumerate(sorted_counts, start=1)]


def parse_ratings(rows: Iterable[tuple]) -> list[tuple[str, str, float]]:
    """Parse ``rating_lines`` rows into ``(user, movie, rating)`` tuples, skipping invalid records."""
    records = (
        record.split(",") for *_, line in rows for record in split_at(line, " \t\r\n\f")
    )
    return [
        (fields[0], fields[1], float(fields[2]))
        for fields in records
        if len(fields) >= 3 and fields[0] != "userId" and fields[1]
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fields[2])
    ]


def unpack_body(filename: str, body: bytes) -> dict[str, bytes] | None:
    """Return ZIP entries by name, or bzip2/gzip data under "". None unless the whole body is valid for its extension."""
    try:
        if filename.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(body))
            eocd_offset = len(body) - 22 - len(archive.comment)
            start_offset = min(
                (entry.header_offset for entry in archive.infolist()),
                default=eocd_offset,
            )
            files = {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
            return (
                files
                if start_offset == 0 and body[eocd_offset:].startswith(b"PK\x05\x06")
                else None
            )
        text = b""
        while filename.endswith((".bz2", ".gz")):
            decompressor = (
                bz2.BZ2Decompressor()
                if filename.endswith(".bz2")
                else zlib.decompressobj(31)
            )
            text += decompressor.decompress(body)
            if not (body := decompressor.unused_data):
                return {"": text} if decompressor.eof else None
    except (OSError, EOFError, ValueError, zlib.error, zipfile.BadZipFile):
        pass
    return None
