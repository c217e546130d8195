from collections import Counter, defaultdict

import pytest

from tallyworks.jobs.words import WordCountTable
from tallyworks.operators import words
from tallyworks.plans import words_sql
from tallyworks.plans import words as plans
from tests import by_hand
from tests.support import assert_matches_sql, assert_rows, create_df, read_output_lines


def assert_heavy_hitters(result, counts: Counter):
    total = counts.total()
    estimates = {row.word: row.n_estimate for row in result if row.total == total}
    assert len(estimates) == len(result)
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= set(estimates)
    for word, estimate in estimates.items():
        assert (
            counts[word] >= 0.0005 * total
            and abs(estimate - counts[word]) <= 0.0005 * total
        )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_sketch_estimates_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(Counter)
    for file_name, _, line in by_hand.read_table_rows(data_dir, "book_lines"):
        for word in by_hand.long_words(line):
            counts["file", file_name][word] += 1
            counts["all", ""][word] += 1
    assert_heavy_hitters(
        plans.frequent_words_approx(spark, data_dir).collect(), counts["all", ""]
    )

    vocabulary_sizes = plans.distinct_words_approx(spark, data_dir).collect()
    assert sorted((row.scope, row.file_name) for row in vocabulary_sizes) == sorted(
        counts
    )
    for scope, file_name, n_words, n_distinct in vocabulary_sizes:
        exact_counts = counts[scope, file_name]
        assert n_words == exact_counts.total() and n_distinct == pytest.approx(
            len(exact_counts), rel=0.05, abs=2
        )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    occurrences = spark.range(600_000, numPartitions=5).selectExpr(
        "string(IF(id % 2 = 0, -id, floor(pow(id / 600000, 3) * 400))) AS word"
    )
    counts = Counter(occurrences.toArrow()["word"].to_pylist())
    assert_heavy_hitters(words.find_heavy_hitters(occurrences).collect(), counts)


def test_handles_books_without_long_words(spark):
    lines = create_df(spark, "book_lines", [("a.txt", 1, "so few")])
    assert_rows(words.find_heavy_hitters(words.extract_long_words(lines)), [])
    assert_rows(words.estimate_vocabulary_sizes(lines), [("all", "", 0, 0)])


def test_all_counts_are_written_in_rank_order(spark, odd_dir, tmp_path):
    plans.word_counts(spark, odd_dir, str(tmp_path / "counts"))
    lines = by_hand.read_table_rows(odd_dir, "book_lines")
    counts = Counter(word for *_, line in lines for word in by_hand.long_words(line))
    assert read_output_lines(tmp_path / "counts") == [
        f"{word}\t{n}" for _, word, n in by_hand.rank_by_count(counts)
    ]


def test_loads_are_idempotent_and_independent_of_batching_and_order(
    spark, odd_dir, tmp_path
):
    lines = by_hand.read_table_rows(odd_dir, "book_lines")
    file_names = sorted({file_name for file_name, *_ in lines}, reverse=True)
    for file_name in [*file_names, file_names[0]]:
        batch_df = create_df(
            spark, "book_lines", [line for line in lines if line[0] == file_name]
        )
        WordCountTable(spark, str(tmp_path)).add(batch_df)
    assert_matches_sql(
        WordCountTable(spark, str(tmp_path)).read(), odd_dir, words_sql.WORD_TOTALS
    )
