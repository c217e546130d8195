"""Test document generators. All words, insults, low-quality text and corruption are synthetic."""

import random
import re
import zlib
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyworks.llm.documents import DOCUMENT_SCHEMA
from tests.support import create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "kept",
    "cleaned",
    "score",
    "size",
    "copies",
    "pattern",
    "identity",
    "band",
    "first",
    "stays",
    "label",
    "counts",
    "digest",
    "line",
    "set_id",
    "sources",
    "start",
    "length",
    "_salt",
    "Log_Ratio",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCLAIR Éclair éclair\xa0no-break 🙂 𝐛𝐨𝐥𝐝 日本語のテキスト\x00nul",
    "#*$%&|<> --- !!!",
    "twice the same\r\ntwice the same\r\n \n \ntwice the same",
    "la " * 40,
    "x" * 3000,
)


def word(rng: random.Random) -> str:
    return "".join(
        rng.choices(SYLLABLES[: rng.choice([6, 20, 98])], k=rng.randint(1, 3))
    )


def sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(word(rng) for _ in range(n_words)).capitalize() + "."


def generate_prose(rng: random.Random, n_lines: int = 4) -> str:
    return "\n".join(sentence(rng, rng.randint(15, 40)) for _ in range(n_lines))


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_prose(rng).split()
    return rng.choice(
        [" | ".join(words), "### ".join(words), "!! ".join(words).upper()]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def in_fold(doc_id: int | None, n_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "xx", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case and very long texts, nulls in every column, duplicate rows and IDs, and extreme IDs."""
    rng = random.Random(1)
    duplicate_row = (9000, generate_prose(rng), "xx", "s1", 1)
    return [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, generate_prose(rng, 4000)], first_id=8000
        ),
        (None, generate_prose(rng), None, None, None),
        (None, None, None, None, None),
        duplicate_row,
        duplicate_row,
        (9000, generate_prose(rng), "xx", "", 1),
        (-(2**63), generate_prose(rng), "xx", "é", 1),
        (2**63 - 1, generate_prose(rng), "xx", "Z", 1),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit("k"), lit(1))
    }
    return (
        create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns).coalesce(3)
    )


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write a dataset directory and return its path. ``labels`` are ``(doc_id, quality, toxic)`` tuples."""
    string_type, long_type = pa.string(), pa.int64()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
    }
    for (name, fields), table_rows in zip(schemas.items(), (rows, labels)):
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in table_rows], pa.schema(fields)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
