"""Check that incrementally merging new files into existing output matches a full recomputation."""

import pytest

from tallyworks.plans import ratings, routes, words
from tests import by_hand
from tests.odd_rows import write_rows
from tests.support import assert_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (words.word_counts_merge, "book_lines"),
        (ratings.rating_totals_merge, "rating_lines"),
        (ratings.latest_ratings_upsert, "rating_lines"),
        (ratings.distinct_raters_approx, "rating_lines"),
        (routes.route_table_merge, "flights"),
    ],
)
def test_incremental_merge_adds_new_file_without_double_counting(
    spark, odd_dir, tmp_path, plan, table
):
    rows = by_hand.read_table_rows(odd_dir, table)
    # The late-arriving flights belong to months that have already been loaded.
    late_mask = [
        i % 4 == 0 if table == "flights" else row[0] == rows[0][0]
        for i, row in enumerate(rows)
    ]
    input_dir = tmp_path / "data" / f"{table}.parquet"
    output_dir = str(tmp_path / "table")
    write_rows(
        input_dir / "first.parquet",
        table,
        [row for row, is_late in zip(rows, late_mask) if not is_late],
    )
    first_result = collect_sorted_rows(plan(spark, str(input_dir.parent), output_dir))

    write_rows(
        input_dir / "second.parquet",
        table,
        [row for row, is_late in zip(rows, late_mask) if is_late],
    )
    expected = collect_sorted_rows(plan(spark, odd_dir))
    assert first_result != expected
    assert_rows(plan(spark, f"{input_dir.parent.as_uri()}/", output_dir), expected)
