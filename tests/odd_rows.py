"""A small dataset of edge cases. All posts, names and corrupt files in it are synthetic test data."""

import bz2
import gzip
import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.jobs.routes import END, HUB, VIA
from tallyworks.sources.dataset import SCHEMAS
from tests.support import utc

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "  \t ",
    "...",
    "null",
    " Good  good flight. Bad food!! It landed ",
    "#Flight was bad bad bad",
    "flights aren't GOOD,, don't,\tgood\tflight",
    'She said "awful", then \\"great\\"\r\nflight\rdelay\n',
    "CAFÉ café cafe\u0301 delay\xa0good 🙂flight 𝐛𝐨𝐥𝐝 ｗｉｄｅ",
    "!? . mixed flight\x0b. v1.2 http://x.invalid/a",
    "The the THE today Today",
    "lost bag; Flight42 flight_42",
)
SUBJECTS = [
    f"{stem}{suffix}"
    for stem in ("seat", "crew", "gate", "meal", "fare")
    for suffix in "abcdefgh"
]


def build_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "airline_posts": _make_airline_posts(rng),
        "book_lines": _make_book_lines(rng),
        "downloads": _make_downloads(),
        "flights": _make_flights(rng),
        "live_posts": _make_live_posts(rng),
        "order_products": _make_order_lines(rng),
        "products": _products(),
        "rating_lines": _make_rating_lines(rng),
        "word_lists": _make_word_lists(),
    }


def _make_post_text(rng: random.Random) -> str:
    words = rng.choices(
        [*SUBJECTS, "good", "bad", "flight", "delay", "the", "well,", "so."], k=9
    )
    return " ".join(words)


def _make_airline_posts(rng: random.Random) -> list[tuple]:
    labels = ["negative", "neutral", "positive"] * 3 + [
        None,
        "",
        "Negative",
        "positive ",
        "5",
    ]
    airlines = ["Aéro", "Best, Ltd.", "best, ltd.", "Zed"] * 3 + [None, ""]
    timestamps = [
        None,
        utc(2024, 2, 1, 23, 59, 59, 999_999),
        utc(2024, 2, 2),
        utc(1969, 12, 31, 23, 59, 59, 1),
    ]
    texts = [*EDGE_CASE_TEXTS * 4, *(_make_post_text(rng) for _ in range(150))]
    rows = [
        (rng.choice(airlines), rng.choice(labels), text, rng.choice(timestamps))
        for text in texts
    ]
    rows.append(("Never scored", "mixed", "some text", timestamps[2]))
    return [(1000 - i, i // 2, *row) for i, row in enumerate(rows)]


def _make_book_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "Elephant, elephant; ELEPHANT-giraffe!",
        "because However zebra giraffe's",
        "user@example.com shouldn't",
        "no\xa0break\fformfeed\tvertical\x0btabbed “curly”",
        "𝐛𝐨𝐥𝐝 𝐛𝐨𝐥𝐝𝐞𝐫 ｗｉｄｅｓｔ ÉCLAIRS éclairs МАЯКОВ",
        "broken\nacross\r\nseveral lines",
        " ".join(f"word{rng.randrange(40):02d}" for _ in range(3000)),
    ]
    rows = [(f"book {i % 4}.txt", i + 1, line) for i, line in enumerate(lines * 2)]
    return [*rows, ("blank.txt", 1, ""), ("blank.txt", 2, "  a  ")]


def _make_downloads() -> list[tuple]:
    text = "Première ligne\r\nsecond elephant\rthird\n\nform\ffeed\u2028kept\x85elephant".encode()
    inner_zip = build_zip(("inner.txt", b"inner"))
    outer_zip = build_zip(
        ("inner.zip", inner_zip), ("after.txt", b"x" * 200), method=zipfile.ZIP_STORED
    )
    responses = [
        ("a.txt.bz2", 3, 200, bz2.compress(text)),
        ("a.txt.gz ", 2, 200, gzip.compress(b"older elephant\n")),
        ("a.txt.bz2", 9, 200, bz2.compress(text)[:-3]),
        ("a.txt.bz2", 9, 404, bz2.compress(b"error page")),
        ("tie.txt.gz", 1, 200, gzip.compress(b"smaller id")),
        ("tie.txt.gz", 1, 200, gzip.compress(b"greater id\r")),
        ("latin.txt.gz", 1, 200, gzip.compress("déjà-vu éclairs\n".encode("latin-1"))),
        (
            "joined.txt.bz2",
            1,
            200,
            bz2.compress(b"two stre\xc3")
            + bz2.compress(b"\xa4ms\r")
            + bz2.compress(b"\n"),
        ),
        ("empty.txt.gz", 1, 200, gzip.compress(b"")),
        ("twice.gz.gz", 1, 200, gzip.compress(b"\n")),
        ("padded.txt.gz", 1, 200, gzip.compress(b"padded") + b"\0\0"),
        ("trailing.txt.bz2", 1, 200, bz2.compress(b"trailing") + b"junk"),
        ("wrong.txt.gz", 1, 200, bz2.compress(b"other codec")),
        ("nothing.txt.bz2", 1, 200, b""),
        ("null.txt.bz2", 1, 200, None),
        ("silent.txt.bz2", 1, None, bz2.compress(b"no status")),
        ("plain.txt", 1, 200, b"plain"),
        ("upper.txt.GZ", 1, 200, gzip.compress(b"upper")),
        ("b.v1.zip", 1, 200, build_zip(("gone.txt", b"gone"))),
        (
            "b.v2.zip ",
            2,
            200,
            build_zip(
                ("d/", b""),
                ("d/x", b"1"),
                ("../up", b""),
                ("/abs", inner_zip),
                ("d/x", b"2"),
            ),
        ),
        ("b.v3.zip", 3, 200, outer_zip[: outer_zip.index(b"after.txt")]),
        ("emptied.zip", 1, 200, build_zip(("old.txt", b"old"))),
        ("emptied.zip", 2, 200, build_zip()),
        (
            "flipped.zip",
            1,
            200,
            build_zip(("f", b"abcdef"), method=zipfile.ZIP_STORED).replace(
                b"abcdef", b"abcdeX"
            ),
        ),
        ("page.zip", 1, 200, b"<html>not found</html>"),
        ("failed.zip", 1, 500, inner_zip),
    ]
    return [
        (
            download_id,
            f"http://mirror.invalid/{download_id}/{name}",
            utc(2024, 2, day),
            status,
            body,
        )
        for download_id, (name, day, status, body) in enumerate(responses)
    ]


def _make_flights(rng: random.Random) -> list[tuple]:
    cities = [
        HUB,
        HUB,
        VIA,
        END,
        HUB.upper(),
        f"{VIA} ",
        "Ｗide",
        "𝐁old",
        "Åre",
        "",
        None,
    ]
    routes = [(rng.choice(cities), rng.choice(cities)) for _ in range(70)]
    routes += [(HUB, VIA), (VIA, END)] * 4
    routes += [
        (END, "Arrivals only"),
        ("Departures only", HUB),
        ("Dead end", "Nowhere"),
        ("Loop", "Loop"),
    ]
    routes += [
        (END, "Chain 0"),
        *((f"Chain {hop}", f"Chain {hop + 1}") for hop in range(12)),
    ]
    airports = ["1", "01", "", None]
    dates = [date(2023, 1, 31), date(2023, 2, 1), date(2023, 2, 28), date(2024, 1, 1)]
    return [
        (rng.choice(dates), rng.choice(airports), src, rng.choice(airports), dst)
        for src, dst in routes
    ]


def _make_live_posts(rng: random.Random) -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS * 3, *(_make_post_text(rng) for _ in range(80))]
    posts = []
    for post_id, text in enumerate(texts):
        created_at = utc(2024, 3, 4, 22) + timedelta(
            minutes=30 * rng.randrange(8), microseconds=-(post_id % 2)
        )
        lang = (
            "en"
            if post_id < len(EDGE_CASE_TEXTS)
            else rng.choice(["en"] * 6 + ["EN", "en-gb", "fr", None])
        )
        posts.append(
            (
                post_id,
                post_id % 9,
                created_at,
                created_at + timedelta(seconds=5),
                lang,
                text,
            )
        )
    posts_with_duplicates = posts + rng.choices(posts, k=30) + [posts[6]] * 60
    rng.shuffle(posts_with_duplicates)
    return posts_with_duplicates


def _make_order_lines(rng: random.Random) -> list[tuple]:
    product_ids = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99, None]
    lines = [
        (rng.randrange(150), rng.choice(product_ids), None, rng.choice([0, 1, None]))
        for _ in range(500)
    ]
    return [
        *lines,
        *((-1, rng.choice(product_ids), 1, 0) for _ in range(250)),
        (900, 99, 1, 0),
        (901, None, 1, 0),
    ]


def _products() -> list[tuple]:
    names = [
        "Milk",
        'Bread, "fresh"',
        "Milk",
        "milk",
        "Milk ",
        None,
        "Ｗide",
        "𝐁old",
        "Two\nlines",
        "",
        "Unsold",
    ]
    return [
        (i + 1, name, None, [1, 2, 10, None][i % 4]) for i, name in enumerate(names)
    ]


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "userId,movieId,rating,timestamp",
        "",
        " 1,7,4.0,100\t1,07,5,100  1,7,2.5,100\f1,7,1,99 ",
        "userId 5 5,7 5,,4 5,7, ,,, ,7,3,5",
        '2,7,4x,1 2,7,NaN,1 2,7,1e1,1 2,7,"4",1 2,7,.5,1 2,7,4.,1 2,7,+4,1 2,7,٤,1',
        "3,8,-1 3,8,04.50,,extra 3,9,3,12345678901 3,9,2,9999999999,x,y 3,10,3.7,-5",
        "4,11,3.7,1675209599 4,11,3.7,1675209600 4,11,3.7,1675209600",
    ]
    lines += [
        f"{rng.randrange(6)},{rng.choice([1, 1, 2, rng.randrange(40)])},{rng.randint(1, 10) / 2},"
        f"{rng.choice([1672531200, 1675209600])}"
        for _ in range(200)
    ]
    return [(f"ratings {i % 5}.csv", i + 1, line) for i, line in enumerate(lines)]


def _make_word_lists() -> list[tuple]:
    word_lists = {
        "positive": ["good", "good", "great", "mixed", "Landed", "", "top-notch"],
        "negative": ["bad", "awful", "mixed", " delay", "; a comment", "typed\r"],
        "stop": ["the", "it", "don't", "Today", "great"],
        "keyword": ["flight", "FLIGHT", "Café", "delay", "lost bag", "zeppelin"],
        "": ["good"],
        "007": ["bad"],
    }
    return [(name, word) for name, words in word_lists.items() for word in words]
