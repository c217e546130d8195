from collections import defaultdict

import pytest

from tallyworks.jobs.ratings import CurrentRatingsTable, RatingTotalsTable
from tallyworks.operators import ratings
from tallyworks.plans import ratings_sql
from tallyworks.plans import ratings as plans
from tests import by_hand
from tests.support import assert_matches_sql, assert_rows, create_df


def assert_quartiles(result, ratings_by_movie: dict[str, list[float]]):
    assert len(result) == len(ratings_by_movie)
    for movie, n, *quartiles in result:
        assert n == len(ratings_by_movie[movie]) and quartiles == sorted(quartiles)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in ratings_by_movie[movie]
            assert (
                sum(rating < value for rating in ratings_by_movie[movie])
                <= (quantile + 0.01) * n
            )
            assert (
                sum(rating <= value for rating in ratings_by_movie[movie])
                >= (quantile - 0.01) * n
            )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_sketch_estimates_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings_by_movie = defaultdict(list)
    raters_by_movie = defaultdict(list)
    for user, movie, rating in by_hand.parse_ratings(
        by_hand.read_table_rows(data_dir, "rating_lines")
    ):
        ratings_by_movie[movie].append(rating)
        if user:
            raters_by_movie[movie].append(user)
    assert_quartiles(
        plans.rating_quartiles_approx(spark, data_dir).collect(), ratings_by_movie
    )

    estimates = plans.distinct_raters_approx(spark, data_dir).collect()
    assert len(estimates) == len(raters_by_movie)
    for movie, n_votes, n_users in estimates:
        assert n_votes == len(raters_by_movie[movie])
        assert n_users == pytest.approx(
            len(set(raters_by_movie[movie])), rel=0.05, abs=2
        )


def test_estimates_quartiles_of_distinct_ratings_across_partitions(spark):
    ratings_df = spark.range(60_000, numPartitions=13).selectExpr(
        "string(least(floor(sqrt(2 * id)), 120)) AS movie_id",
        "double(hash(id)) AS rating",
    )
    ratings_by_movie = defaultdict(list)
    for movie, rating in ratings_df.collect():
        ratings_by_movie[movie].append(rating)
    assert_quartiles(
        ratings.estimate_rating_quartiles(
            ratings_df.repartition(13, "rating")
        ).collect(),
        ratings_by_movie,
    )


def test_equal_means_tie_despite_floating_point_error(spark):
    lines_df = create_df(
        spark, "line string", [("1,b,0.1 1,b,0.1 1,b,0.1 1,a,0.1 1,c,0.1",)]
    )
    top_rated_df = ratings.get_top_rated(
        ratings.aggregate_ratings(ratings.parse_valid_ratings(lines_df))
    )
    assert_rows(top_rated_df.select("rank", "movie_id"), [(1, "a"), (2, "b"), (3, "c")])


def test_nearly_equal_means_do_not_tie(spark):
    lines_df = create_df(
        spark,
        "line string",
        [(f"1,a,4.00000000001 1,b,4.00000000004 1,c,{10**30} 1,c,1 1,d,-{10**12}",)],
    )
    top_rated_df = ratings.get_top_rated(
        ratings.aggregate_ratings(ratings.parse_valid_ratings(lines_df))
    )
    assert_rows(
        top_rated_df.drop("n"),
        [
            (1, "c", 5e29),
            (2, "b", 4.00000000004),
            (3, "a", 4.00000000001),
            (4, "d", -1e12),
        ],
    )


def test_high_cardinality_rater_estimates_are_accurate_across_files(spark):
    ratings_df = spark.range(600_000).selectExpr(
        "string(id % 7) AS file_name",
        "string(id % 3) AS movie_id",
        "string(id DIV 3 % shiftleft(30000, int(id % 3))) AS user_id",
    )
    for movie, n_votes, n_users in ratings.estimate_raters(
        ratings.build_rater_sketches(ratings_df)
    ).collect():
        assert n_votes == 200_000 and n_users == pytest.approx(
            30_000 << int(movie), rel=0.05
        )


def test_malformed_records_are_quarantined_with_source_line(spark, odd_dir, tmp_path):
    records = plans.parse_rating_records(spark, odd_dir, str(tmp_path)).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    malformed = [
        (row.record, row.status)
        for row in records
        if row.status not in ("ok", "header")
    ]
    assert sorted((row.record, row.reason) for row in quarantined) == sorted(malformed)
    assert all(row.record in row.line for row in quarantined)
    valid_df = spark.read.parquet(str(tmp_path / "ratings")).select(
        "user_id", "movie_id", "rating"
    )
    assert_rows(
        valid_df,
        by_hand.parse_ratings(by_hand.read_table_rows(odd_dir, "rating_lines")),
    )


@pytest.mark.parametrize(
    ("table", "sql", "hidden"),
    [
        (RatingTotalsTable, ratings_sql.RATING_TOTALS, ["exact_sum"]),
        (
            CurrentRatingsTable,
            ratings_sql.CURRENT_RATINGS,
            ["file_name", "line_no", "record_no"],
        ),
    ],
    ids=["totals", "current"],
)
def test_table_loads_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, table, sql, hidden
):
    lines = by_hand.read_table_rows(odd_dir, "rating_lines")
    file_names = sorted({name for name, *_ in lines}, reverse=True)
    for name in [*file_names, file_names[0]]:
        table(spark, str(tmp_path)).add(
            create_df(spark, "rating_lines", [row for row in lines if row[0] == name])
        )
    assert_matches_sql(table(spark, str(tmp_path)).read().drop(*hidden), odd_dir, sql)
