import random
from itertools import combinations

import pytest

from tallyworks.llm import overlaps
from tallyworks.llm.chosen_path import ChosenPaths
from tallyworks.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.made_up import (
    make_document_rows,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    make_edge_case_documents,
    sentence,
    words_of,
)
from tests.support import assert_rows, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text, *_ in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingle_sets[i]
        and 9 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]))
    ]
    return [
        (
            rows[index][0],
            min(
                (rows[member][0] for member in component),
                key=lambda doc_id: (doc_id is not None, doc_id),
            ),
            sum(index in edge for edge in edges),
            sum(
                index in edge and shingle_sets[edge[0]] == shingle_sets[edge[1]]
                for edge in edges
            ),
        )
        for index, component in find_connected_components(
            range(len(rows)), edges
        ).items()
    ]


def numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}-{i}" for i in range(start, start + count))


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["default", "tiny buckets and blocks"]
)
def test_similarity_classes_match_brute_force(spark, request, monkeypatch, crowded):
    rng = random.Random(16)
    original = sentence(rng, 150)
    boilerplate = sentence(rng, 25)
    texts = [
        *(
            apply_random_edits(rng, original, rng.choice([0, 1, 1, 1, 2, 3, 5]))
            for _ in range(70)
        ),
        *(f"{boilerplate} {sentence(rng, 40)}" for _ in range(40)),
        *(numbered_words("chain", 10 * step, 94) for step in range(12)),
        *(numbered_words("just apart", 11 * step, 49) for step in range(3)),
        *["Four words, no more", "four  WORDS, no more\n", "four words, no"],
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts) + make_edge_case_documents()
    if crowded:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(overlaps, "BLOCK_SETS", 7)
    search = ChosenPaths(small_bucket=6 if crowded else 256)
    assert_rows(
        similarity_classes(create_documents_df(spark, rows), search),
        brute_force_jaccard_join(rows),
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [
        numbered_words(f"pair{pair}", shift, 49)
        for pair in range(1500)
        for shift in (0, 5)
    ]
    classes = similarity_classes(
        create_documents_df(spark, make_document_rows(texts)), ChosenPaths(recall=0.95)
    )
    assert classes.filter(
        "n_links = 1 AND class_id = doc_id - doc_id % 2"
    ).count() >= 0.95 * len(texts)


def test_deeper_paths_and_higher_recall_require_more_runs():
    search = ChosenPaths(recall=0.99)
    n_runs = search.runs_needed([])
    assert search.runs_needed([4] * n_runs) == 0 < search.runs_needed([12] * n_runs)
    assert (
        ChosenPaths(recall=0.9).runs_needed([])
        < n_runs
        < ChosenPaths(recall=0.999_999).runs_needed([])
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_compare(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(overlaps, "_compare", fail_on_compare)
    base_text = sentence(random.Random(17), 120)
    texts = [f"{base_text} stamp{i % 6000}" for i in range(9000)]
    classes = similarity_classes(create_documents_df(spark, make_document_rows(texts)))
    assert_rows(
        classes.groupBy("class_id", "n_links", "n_copies").count(),
        [(0, 8999, 1, 6000), (0, 8999, 0, 3000)],
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_class(spark):
    rng = random.Random(18)
    edge_cases = make_edge_case_documents()
    duplicates = [
        (10_000 + i, apply_random_edits(rng, row[1], i % 2), *row[2:])
        for i, row in enumerate([edge_cases[10]] * 2 + [edge_cases[11]])
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, duplicates + edge_cases)
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        create_documents_df(spark, list(dict.fromkeys(edge_cases)))
    )
