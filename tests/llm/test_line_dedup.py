import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import line_buckets, short_lines
from tallyworks.llm.edit_distance import is_similar, levenshtein
from tallyworks.llm.line_dedup import LineMatching, dedup_lines, line_report
from tallyworks.llm.simhash import normalise
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_prose,
    sentence,
)
from tests.support import assert_rows, get_physical_plan


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current_row = [row]
        for column, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[column] + (left_char != right_char),
                    previous_row[column + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def normalize_line(line: str) -> str:
    return " ".join(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", line.lower()))


def brute_force_line_dedup(rows: list[tuple], matching: LineMatching) -> list[tuple]:
    normalized = sorted(
        {
            normalize_line(line)
            for _, text, *_ in rows
            for line in (text or "").split("\n")
        }
        - {""}
    )
    _, blocks, checks = matching.simhash().sign(normalise(pa.array(normalized)))
    buckets = [{*line_blocks} for line_blocks in blocks]
    edges = [
        (normalized[i], normalized[j])
        for i, j in combinations(range(len(normalized)), 2)
        if (
            min(len(normalized[i]), len(normalized[j])) <= 64
            or buckets[i] & buckets[j]
            and int(checks[i] ^ checks[j]).bit_count() <= matching.max_check_distance
        )
        and is_similar(normalized[i], normalized[j], matching.min_similarity)
    ]
    components = find_connected_components(normalized, edges)
    seen = set()
    report = []
    for doc_id, text, *_ in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if normalize_line(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalize_line(line), set())
        report.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return report


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.text("ab 🙂", max_size=40),
    st.text("ab 🙂", max_size=8),
    st.integers(0, 40),
    st.integers(0, 8),
)
def test_edit_similarity_matches_reference_implementation(
    original, inserted, position, n_deleted
):
    edited = original[:position] + inserted + original[position + n_deleted :]
    distance = edit_distance(original, edited)
    assert levenshtein(original, edited) == distance
    assert is_similar(original, edited, 0.8) == (
        5 * distance <= max(len(original), len(edited))
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.text("abcdef ", min_size=20, max_size=60),
    st.randoms(use_true_random=False),
    st.integers(0, 14),
)
def test_edit_similarity_is_exact_for_scattered_edits(original, rng, n_edits):
    edited = original
    for _ in range(n_edits):
        position = rng.randint(0, len(edited))
        edited = (
            edited[:position]
            + rng.choice(["", "x"])
            + edited[position + rng.randrange(2) :]
        )
    assert is_similar(original, edited, 0.8) == (
        5 * edit_distance(original, edited) <= max(len(original), len(edited))
    )


def test_is_similar_skips_levenshtein_for_unrelated_lines_and_single_edits(monkeypatch):
    monkeypatch.setattr(
        "tallyworks.llm.edit_distance.levenshtein",
        lambda *_: pytest.fail("the table was filled"),
    )
    rng = random.Random(8)
    for _ in range(50):
        left, right = (sentence(rng, 40).replace(" ", "")[:100] for _ in range(2))
        assert not is_similar(left, right, 0.8)
        assert is_similar(left, left[:40] + right[:15] + left[60:], 0.8)


def test_is_similar_scales_to_long_lines_with_few_edits():
    rng = random.Random(4)
    line = sentence(rng, 200_000)
    assert is_similar(line, apply_random_edits(rng, line, 50), 0.8)


def test_simhash_is_independent_of_other_lines_in_batch():
    lines = ["", "Ab", " ", "A longer, longer line!", "é 日本語", "!"]
    simhash = LineMatching().simhash()
    per_line_signatures = zip(
        *(simhash.sign(normalise(pa.array([line]))) for line in lines)
    )
    assert all(
        map(
            np.array_equal,
            simhash.sign(normalise(pa.array(lines))),
            map(np.concatenate, per_line_signatures),
        )
    )


@pytest.mark.parametrize(
    ("n_words", "recall"), [(8, 0.8), (12, 0.95), (20, 0.99), (200, 0.99)]
)
def test_single_word_replacement_preserves_a_block_and_meets_recall(n_words, recall):
    rng = random.Random(n_words)
    matching = LineMatching()
    lines = [sentence(rng, n_words) for _ in range(500)]
    edited_lines = [apply_random_edits(rng, line) for line in lines]
    original_sigs, edited_sigs = (
        matching.simhash().sign(normalise(pa.array(batch)))
        for batch in (lines, edited_lines)
    )
    assert (original_sigs.blocks == edited_sigs.blocks).any(axis=1).all()
    assert (
        np.mean(
            np.bitwise_count(original_sigs.check ^ edited_sigs.check)
            <= matching.max_check_distance
        )
        >= recall
    )


def test_removes_near_duplicate_lines_with_few_words(spark):
    # The lines and their typos are synthetic test data.
    long_line = " ".join(["kabelu" * 5, "dofami" * 5, "ruzote" * 5])
    rows = make_document_rows(
        ["aton thonat and", "atin thonat and", long_line, long_line[:-1] + "a"]
    )
    expected = [
        (0, "aton thonat and", 1, 0),
        (1, "", 1, 1),
        (2, long_line, 1, 0),
        (3, "", 1, 1),
    ]
    assert_rows(line_report(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(("percent", "lines_per_side"), [(80, 1000), (45, 8)])
def test_short_lines_are_grouped_by_edit_similarity_alone(
    spark, monkeypatch, percent, lines_per_side
):
    monkeypatch.setattr(short_lines, "LINES_PER_SIDE", lines_per_side)
    monkeypatch.setattr(short_lines, "PAIRS_PER_STEP", 50)
    # The lines and their typos are synthetic test data.
    rng, lines = random.Random(percent), [
        "q" * 64,
        "q" * 80,
        *(f"page {i} of it" for i in range(60)),
    ]
    for _ in range(120):
        line = edited = normalize_line(sentence(rng, rng.randint(1, 14)))[:64]
        for _ in range(len(line) * (100 - percent) // 100 + rng.randrange(3)):
            position = rng.randint(0, len(edited))
            edited = (
                edited[:position]
                + rng.choice(["", *"a éš日🙂"])
                + edited[position + rng.randrange(2) :]
            )
        lines += [line, edited or line]
    normalized = [normalize_line(line) for line in lines]
    pairs = combinations(set(normalized) - {""}, 2)
    edges = [
        pair
        for pair in pairs
        if 100 * levenshtein(*pair) <= (100 - percent) * max(map(len, pair))
    ]
    components = find_connected_components(normalized, edges)
    expected = []
    for doc_id, (line, normalized_line) in enumerate(zip(lines, normalized)):
        is_retained = not normalized_line or components[normalized_line].isdisjoint(
            normalized[:doc_id]
        )
        expected.append((doc_id, line if is_retained else "", 1, int(not is_retained)))
    assert_rows(
        line_report(
            create_documents_df(spark, make_document_rows(lines)),
            LineMatching(percent / 100),
        ),
        expected,
    )


def pack_bands(lines: list[str], lengths: range) -> pa.Table:
    """Return one packed row per length in ``lengths`` that occurs in ``lines``. A line's ID is its index in ``lines``."""
    ids_by_length = {
        length: [line_id for line_id, line in enumerate(lines) if len(line) == length]
        for length in lengths
    }
    bands = [
        (length, ids, "".join(lines[line_id] for line_id in ids))
        for length, ids in ids_by_length.items()
        if ids
    ]
    return pa.table(
        [list(column) for column in zip(*bands)], names=["length", "line", "forms"]
    )


def test_unrelated_lines_with_common_words_yield_few_candidate_pairs():
    # The lines are synthetic test data.
    rng = random.Random(7)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 6)))
        for _ in range(2000)
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    text = " ".join(rng.choices(words, weights, k=60_000))
    lines = [text[60 * i :][: 59 + i % 2] for i in range(4000)]
    tile = short_lines._Tile(
        pack_bands(lines, range(59, 60)), pack_bands(lines, range(60, 61)), 0.8
    )
    assert (
        sum(len(left_indices) for left_indices, _ in tile._candidates())
        < 0.05 * 2000**2
    )


@pytest.mark.parametrize(
    ("length", "percent"),
    [(5, 80), (14, 80), (37, 80), (64, 80), (71, 80), (80, 80), (23, 60)],
)
def test_two_segment_filter_finds_all_pairs_within_max_edit_distance(
    monkeypatch, length, percent
):
    monkeypatch.setattr(short_lines, "PROBES_PER_PAIR", 10**9)
    monkeypatch.setattr(short_lines, "PROBES_PER_STEP", 200)
    monkeypatch.setattr(short_lines, "PAIRS_PER_STEP", 50)
    monkeypatch.setattr(short_lines, "CROWDED_SIZE", 2)
    # The lines and their typos are synthetic test data.
    rng = random.Random(length)
    max_edits = length * (100 - percent) // 100
    lines = set()
    for _ in range(50):
        line = "".join(rng.choices("abcde š日🙂", k=length))
        for n_edits in (
            0,
            max_edits,
            max_edits,
            max_edits,
            max_edits + 1,
            max_edits + 2,
        ):
            edited = list(line)
            n_deleted = rng.randint(max(length - 64, max_edits // 2), max_edits)
            for edit_index, position in enumerate(rng.sample(range(length), n_edits)):
                edited[position] = (
                    ""
                    if edit_index < n_deleted
                    else rng.choice(["x", "x" + line[position], line[position] + "x"])
                )
            lines.add("".join(edited))
    sorted_lines = sorted(lines)
    shorter = pack_bands(sorted_lines, range(length - max_edits, min(length, 64) + 1))
    longer = pack_bands(sorted_lines, range(length, length + 1))
    pairs = product(*(sum(side["line"].to_pylist(), []) for side in (shorter, longer)))
    expected_edges = [
        (i, j)
        for i, j in pairs
        if 0 < levenshtein(sorted_lines[i], sorted_lines[j]) <= max_edits
    ]
    actual_edges = np.transpose(
        short_lines._Tile(shorter, longer, percent / 100).links()
    ).tolist()
    assert expected_edges and find_connected_components(
        range(len(sorted_lines)), actual_edges
    ) == find_connected_components(range(len(sorted_lines)), expected_edges)


def test_tiles_cover_each_candidate_band_pair_once_with_bounded_size():
    n_bands = {47: 2, 48: 1, 60: 40, 64: 3, 80: 17}
    tiles = short_lines._tiles(n_bands, 0.8)
    bands = [
        (length, band) for length, count in n_bands.items() for band in range(count)
    ]
    expected = [
        (left, right)
        for left, right in product(bands, bands)
        if 4 * right[0] / 5 <= left[0] <= min(right[0], 64)
    ]
    assert sorted(pair for tile in tiles for pair in product(*tile)) == expected
    assert (
        max(len(side) for tile in tiles for side in tile) <= short_lines.BANDS_PER_SIDE
    )
    assert len(tiles) < len(expected) / 50


def test_cjk_text_is_matched_at_character_level(spark):
    line = "".join(
        random.Random(25).choices(
            [chr(code_point) for code_point in range(0x4E00, 0x5000)], k=40
        )
    )
    rows = make_document_rows([line, line[:9] + line[10:], line[::-1]])
    expected = [(0, line, 1, 0), (1, "", 1, 1), (2, line[::-1], 1, 0)]
    assert_rows(line_report(create_documents_df(spark, rows * 2)), expected * 2)


@pytest.mark.parametrize("crowded", [False, True], ids=["default", "crowded buckets"])
def test_line_report_matches_brute_force(spark, request, monkeypatch, crowded):
    monkeypatch.setattr(line_buckets, "SCREENED_SIZE", 6)
    rng = random.Random(5)
    originals = [sentence(rng, n_words) for n_words in (8, 12, 20, 30, 60, 90)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(150)
    ]
    texts = [
        "\n".join([*lines[start : start + 3], "", generate_prose(rng, 1)])
        for start in range(0, 150, 3)
    ]
    rows = make_document_rows([*texts, *EDGE_CASE_TEXTS])
    matching = (
        LineMatching(0.85, n_blocks=2, block_bits=3, max_check_distance=20)
        if crowded
        else LineMatching()
    )
    if crowded:
        request.getfixturevalue("as_if_huge")
    assert_rows(
        line_report(create_documents_df(spark, rows), matching),
        brute_force_line_dedup(rows, matching),
    )


def test_keeps_first_line_of_large_cluster_and_preserves_columns_of_edge_case_rows(
    spark,
):
    rng = random.Random(6)
    boilerplate = sentence(rng, 150)
    long_text = generate_prose(rng, 4000)
    unique_lines = [generate_prose(rng, 1) for _ in range(4)]
    near_duplicates = make_document_rows(
        (f"{boilerplate} {i}" for i in range(3000)), first_id=100
    )
    cases = [
        (
            None,
            f"Cookies, please!\n{unique_lines[0]}",
            f"Cookies, please!\n{unique_lines[0]}",
        ),
        (
            1,
            f"COOKIES  please\r\n---\n{unique_lines[1]}\n{unique_lines[1]}\n",
            f"---\n{unique_lines[1]}\n",
        ),
        (2, unique_lines[2], unique_lines[2]),
        (2, unique_lines[2], unique_lines[2]),
        (2, unique_lines[3], unique_lines[3]),
        (3, None, None),
        (4, "", ""),
        (5, long_text, long_text),
        (100, near_duplicates[0][1], near_duplicates[0][1]),
    ]
    docs_df = create_documents_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text, _ in cases]
        + near_duplicates[1:],
    )
    deduped_df = dedup_lines(docs_df, drop_emptied=True)
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and get_physical_plan(deduped_df).count("ArrowEvalPython") == 1
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(doc_id, text, "extra") for doc_id, _, text in cases],
    )
