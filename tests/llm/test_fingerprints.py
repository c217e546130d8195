import random
from collections import defaultdict

import numpy as np
import pytest

from tallyworks.llm.arrays import hash64
from tallyworks.llm.fingerprints import HASH_BASE, Syncmers
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows, create_df


def closed_syncmers(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        polynomial = sum(
            ord(char) * int(HASH_BASE) ** power
            for power, char in enumerate(reversed(smer))
        )
        return int(hash64(np.array([polynomial % 2**32]))[0]) % 2**32

    smer_hashes = [
        hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = (
        (start, smer_hashes[start : start + k - s + 1])
        for start in range(len(text) - k + 1)
    )
    return [
        start for start, hashes in windows if min(hashes) in (hashes[0], hashes[-1])
    ]


def compare_fingerprints(spark, pairs: list[tuple]) -> list:
    syncmers = Syncmers()
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints = pairs_df.select(
        *(syncmers.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints.select(syncmers.compare("one", "other")).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(40, 8), (5, 4)])
def test_anchors_are_closed_syncmers_and_equal_kmers_have_equal_hashes(spark, k, s):
    rng = random.Random(11)
    passage = generate_prose(rng)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 1) + passage + generate_prose(rng, 1) for _ in range(5)),
    ]
    anchors = Syncmers(k, s).anchors(
        create_documents_df(spark, make_document_rows(texts))
    )
    expected = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in closed_syncmers(text or "", k, s) or [0]
    ]
    assert_rows(anchors.drop("hash"), expected)
    kmers_by_hash = defaultdict(set)
    for doc_id, position, digest in anchors.collect():
        kmers_by_hash[digest].add((texts[doc_id] or "")[position : position + k])
    assert (
        len(set().union(*kmers_by_hash.values()))
        == sum(map(len, kmers_by_hash.values()))
        == len(kmers_by_hash)
    )


def test_finds_offsets_of_reordered_passages(spark):
    rng = random.Random(12)
    first, second, *unique_passages = (generate_prose(rng, 8) for _ in range(4))
    left = first + unique_passages[0] + second
    right = second + first + unique_passages[1]
    [match] = compare_fingerprints(spark, [(left, right)])
    assert match.likeness == pytest.approx(
        2 * len(first + second) / len(left + right), abs=0.07
    )
    for (left_start, right_start, length), passage in zip(
        match.passages, (first, second), strict=True
    ):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert length == pytest.approx(len(passage), abs=64)


@pytest.mark.usefixtures("everything_is_hot")
def test_shared_passage_is_attributed_to_first_document(spark):
    rng = random.Random(24)
    passage = generate_prose(rng)
    texts = [
        generate_prose(rng, 2) + passage * (i % 2) + generate_prose(rng, 1)
        for i in range(60)
    ]
    matches = (
        Syncmers()
        .borrowed_passages(
            create_documents_df(
                spark, make_document_rows(texts) + make_edge_case_documents()[-7:]
            )
        )
        .collect()
    )
    assert sorted((row.doc_id, row.source_id) for row in matches) == [
        (i, 1) for i in range(3, 60, 2)
    ]
    for doc_id, start, length, _, source_start, _ in matches:
        assert (
            texts[doc_id][start : start + length]
            == texts[1][source_start : source_start + length]
        )
        assert length == pytest.approx(len(passage), abs=64)


def test_similarity_is_one_for_identical_texts_and_zero_for_unrelated_texts(spark):
    texts = [text for _, text, *_ in make_edge_case_documents()]
    unrelated_text = generate_prose(random.Random(13))
    matches = compare_fingerprints(
        spark,
        [*zip(texts, texts), (None, ""), *((text, unrelated_text) for text in texts)],
    )
    assert [match.likeness for match in matches] == [1.0] * (len(texts) + 1) + [
        0.0
    ] * len(texts)


def test_short_texts_partially_match_edited_copies(spark):
    rng = random.Random(14)
    texts = [generate_prose(rng, 8)[:length] for length in range(3, 260)]
    # Simulate corruption by overwriting the last third of each text.
    edited_pairs = [
        (text, text[: -(len(text) // 3)].ljust(len(text), "#")) for text in texts
    ]
    unrelated_pairs = [
        (text, generate_prose(rng, 8)[: len(text)]) for text in texts if len(text) >= 40
    ]
    matches = compare_fingerprints(spark, edited_pairs + unrelated_pairs)
    for (left, right), match in zip(edited_pairs, matches):
        assert (0.3 if len(left) < 208 else 0) < match.likeness <= 1
        [(left_start, right_start, length)] = match.passages
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
    assert {match.likeness for match in matches[len(edited_pairs) :]} == {0.0}


def test_repetitive_text_similarity_is_proportional_to_overlap(spark):
    [match] = compare_fingerprints(spark, [("x" * 300_000, "x" * 100_000)])
    assert match.likeness == pytest.approx(0.5, abs=0.001) and match.passages == [
        (0, 0, 100_000)
    ]


def test_empty_input_returns_no_anchors(spark):
    assert Syncmers().anchors(create_documents_df(spark, [])).collect() == []
