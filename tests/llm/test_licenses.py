"""Tests for license detection. The license notices here are embedded in synthetic documents."""

import random
import re

import pytest

from tallyworks.llm import plans
from tallyworks.llm.license_templates import NOTICES, Template
from tallyworks.llm.licenses import LicenseIndex
from tests.llm.made_up import (
    make_document_rows,
    ascii_lower,
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def compute_base_columns(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def scan_licenses(spark, texts: list[str], **options) -> list[list]:
    docs = create_documents_df(spark, make_document_rows(texts))
    scan_results = docs.select(
        "doc_id", LicenseIndex.build(docs, **options).scan("text")["matches"]
    )
    return [matches for _, matches in sorted(scan_results.collect())]


def test_finds_every_occurrence_of_license_family_names(spark, tmp_path):
    rng = random.Random(19)
    fragments = [
        "GNU general",
        "Public",
        "license",
        "LICENSE",
        "Apache",
        "cc",
        "BY",
        "mit",
        "mité",
        "4.0",
        "submit",
    ]
    separators = [" ", " ", "\n", "-", "_", " (", "\xa0", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(i % 30))
        for i in range(3000)
    ]
    rows = (
        make_document_rows([*texts, "ends in GNU General", "Public License begins"])
        + make_edge_case_documents()
    )
    result = plans.license_labels(spark, write_corpus(tmp_path, rows)).toArrow()
    assert_rows(
        result.drop_columns(["labels", "score"]),
        [(row[0], *compute_base_columns(row[1])) for row in rows],
    )
    for row in result.to_pylist():
        labels = row["labels"].split(",")
        assert labels == sorted({*labels, *filter(None, row["base_labels"].split(","))})
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_detects_each_full_notice_embedded_in_other_text(spark):
    rng = random.Random(20)
    texts = [
        f"{generate_prose(rng)}\n# {''.join(notice.parts()).upper()}\n{generate_prose(rng)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, scan_licenses(spark, texts, templates=NOTICES)):
        assert max(matches, key=lambda match: match.score).label == notice.label


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    templates = [
        Template(
            "demo",
            "[you may copy] this work of the author [without any fee] if you like",
        )
    ]
    texts = [
        "So: you may copy this work of the author without any fee if you like.",
        "You may copy this work of Example Widgets and Sons, Ltd. without any fee.",
        "You may copy this work of the author for a fee if you like.",
        "You may not copy this work of the author without any fee if you like.",
        f"You may copy this work {'and much else ' * 9} without any fee",
        "Without any fee you may copy",
    ]
    exact_matches, partial_matches, *unmatched = scan_licenses(
        spark, texts, templates=templates
    )
    assert exact_matches == [("demo", 0, 1, 1.0)] and unmatched == [[]] * 4
    assert [match.start for match in partial_matches] == [0] and 0.5 < partial_matches[
        0
    ].score < 0.9


def test_phrases_are_indexed_by_rarest_words(spark):
    docs = create_documents_df(
        spark,
        make_document_rows(
            ["the common and usual words", "the usual odd ones", "common"]
        ),
    )
    index = LicenseIndex.build(docs, [Template("demo", "[the rare common odd usual]")])
    assert sorted(index.templates.postings[:, 2]) == [1, 3]
    with pytest.raises(ValueError, match="key phrases"):
        LicenseIndex.build(docs, [Template("demo", "no brackets")])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert plans.license_labels(spark, empty_dir).collect() == []
