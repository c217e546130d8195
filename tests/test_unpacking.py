"""The damaged bodies here are made up for the tests."""

import bz2
import gzip
import hashlib
import random
import re
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.operators import unpacking
from tests.odd_rows import build_zip

COMPRESSORS = {"bz2": bz2.compress, "gz": gzip.compress}
CODECS = st.sampled_from(list(COMPRESSORS))
CONTENT = st.lists(
    st.sampled_from([b"a", b"\r", b"\n", b"\x0c", "é".encode(), b"\xe9"])
).map(b"".join)

patch_small_buffers = patch.multiple(
    unpacking, READ_BYTES=5, PIECE_BYTES=3, PART_BYTES=4
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@patch_small_buffers
@deterministic_settings
@given(st.lists(CONTENT, min_size=1, max_size=3), CODECS)
def test_streams_unpack_alike_wherever_the_buffers_end(streams, codec):
    body = b"".join(map(COMPRESSORS[codec], streams))
    content = b"".join(streams)
    encoding = "latin-1" if b"\xe9" in content else "utf-8"
    digest = hashlib.sha256(content).hexdigest()
    assert list(unpacking.inspect_text(body, codec)) == [
        (len(content), digest, encoding)
    ]

    numbers, parts, sizes, digests = zip(*unpacking.text_parts(body, codec))
    assert b"".join(parts) == content and numbers == tuple(range(len(parts)))
    assert (sizes[-1], digests[-1]) == (len(content), digest) and not any(digests[:-1])

    expected = re.split("\r\n|\r|\n", content.decode(encoding))
    expected = expected if expected[-1] else expected[:-1]
    blocks = unpacking.line_blocks(body, codec, encoding)
    lines = [
        line for first, block in blocks for line in enumerate(block.split("\n"), first)
    ]
    assert lines == list(enumerate(expected, 1))


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_every_cut_and_any_trailer_is_corrupt(codec):
    body = COMPRESSORS[codec](b"some text " * 20)
    damaged = [body[:length] for length in range(len(body))] + [
        body + b"\0",
        body + body[:5],
        b"x" + body,
    ]
    for candidate in damaged:
        assert list(unpacking.inspect_text(candidate, codec)) == [(None, None, None)]


def test_a_huge_file_comes_in_bounded_parts():
    body = gzip.compress(bytes(100 << 20), compresslevel=1)
    sizes = [len(part) for _, part, _, _ in unpacking.text_parts(body, "gz")]
    assert (
        sum(sizes) == 100 << 20
        and max(sizes) <= unpacking.PART_BYTES + unpacking.PIECE_BYTES
    )


def test_a_cut_archive_is_not_mistaken_for_one_stored_inside():
    body = build_zip(
        ("inner.zip", build_zip(("a", b"a"))),
        ("empty.zip", build_zip()),
        method=zipfile.ZIP_STORED,
    )
    assert list(unpacking.inspect_archive(body)) == [(True,)]
    assert not any(
        intact
        for length in range(len(body))
        for (intact,) in unpacking.inspect_archive(body[:length])
    )


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_a_damaged_archive_is_either_refused_or_extracts(method):
    chance = random.Random(method)
    for _ in range(3000):
        body = bytearray(build_zip(("é.txt", b"text " * 9), ("d/", b""), method=method))
        body[chance.randrange(len(body))] = chance.randrange(256)
        if list(unpacking.inspect_archive(bytes(body))) == [(True,)]:
            assert list(unpacking.archive_parts(bytes(body)))


def test_nothing_but_its_own_comment_may_surround_an_archive():
    plain = build_zip(("a", b"a"))
    commented = plain[:-2] + b"\x04\x00note"
    assert all(
        unpacking.passes_integrity_check(body, "zip")
        for body in (plain, commented, build_zip())
    )
    for body in (
        plain + b"\0\0",
        plain + plain,
        b"junk" + plain,
        commented + b"!",
        commented[:-1],
        build_zip() * 2,
        b"",
    ):
        assert not unpacking.passes_integrity_check(body, "zip")
