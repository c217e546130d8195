"""Check the physical plan properties that keep simple scans and aggregations fast at scale."""

import pytest

from tallyworks.plans import (
    airlines,
    baskets,
    classification,
    feed,
    ratings,
    routes,
    words,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("plan", "n_shuffles", "columns_read"),
    [
        (ratings.movie_rating_means, 1, "line:string"),
        (ratings.top_rated_min_votes, 1, "line:string"),
        (words.top_words_per_file, 2, "file_name:string,line:string"),
        (routes.city_degrees, 2, "origin_airport_id:string,origin_city_name:string"),
        (baskets.order_baskets, 1, "order_id:bigint,product_id:bigint>"),
        (
            airlines.airline_sentiment_means,
            1,
            "airline:string,airline_sentiment:string,text:string>",
        ),
        (
            classification.split_train_test,
            0,
            "label_id:bigint,post_id:bigint,airline_sentiment:string,text:string>",
        ),
        (classification.clean_post_tokens, 0, "label_id:bigint,text:string>"),
        (classification.hashed_term_frequencies, 1, "label_id:bigint,text:string>"),
        (feed.lexicon_post_scores, 1, "post_id:bigint,lang:string,text:string>"),
        (feed.sentence_sentiment_classes, 1, "post_id:bigint,lang:string,text:string>"),
    ],
)
def test_plan_limits_shuffles_prunes_columns_and_avoids_python_udfs(
    spark, small_dir, plan, n_shuffles, columns_read
):
    physical_plan = get_physical_plan(plan(spark, small_dir))
    assert physical_plan.count("Exchange hashpartitioning") == n_shuffles
    assert f"ReadSchema: struct<{columns_read}" in physical_plan
    assert not any(
        node in physical_plan
        for node in ("Python", "Arrow", "CartesianProduct", "NestedLoop")
    )


def test_language_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(lang,en)" in get_physical_plan(
        feed.meaningful_words(spark, small_dir)
    )


def test_rating_record_is_split_and_validated_once(spark, small_dir):
    physical_plan = get_physical_plan(ratings.movie_rating_means(spark, small_dir))
    assert physical_plan.count("split(") == physical_plan.count("RLIKE(") == 1
