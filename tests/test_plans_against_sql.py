"""Compare every plan that has an exact result with its reference SQL query."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyworks.plans import (
    airlines,
    airlines_sql,
    baskets,
    baskets_sql,
    classification,
    classification_sql,
    feed,
    feed_sql,
    loading,
    loading_sql,
    ratings,
    ratings_sql,
    routes,
    routes_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

SQL_BY_PLAN = {
    loading.load_labelled_posts_csv: loading_sql.FLAGGED_POSTS,
    loading.infer_csv_column_types: loading_sql.COLUMN_KINDS,
    loading.load_word_lists: loading_sql.WORD_POLARITIES,
    words.top_words: words_sql.TOP_WORDS,
    words.word_counts: words_sql.WORD_COUNTS,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    words.file_keywords_tf_idf: words_sql.FILE_KEYWORDS,
    words.word_counts_merge: words_sql.WORD_TOTALS,
    words.stream_top_words: words_sql.TOP_WORDS,
    ratings.top_rated_movies: ratings_sql.TOP_RATED,
    ratings.parse_rating_records: ratings_sql.RATING_RECORDS,
    ratings.movie_rating_means: ratings_sql.RATING_MEANS,
    ratings.top_rated_min_votes: ratings_sql.TOP_RATED_WITH_MIN_COUNT,
    ratings.rating_totals_merge: ratings_sql.RATING_TOTALS,
    ratings.latest_ratings_upsert: ratings_sql.CURRENT_RATINGS,
    ratings.stream_monthly_top_rated: ratings_sql.MONTHLY_TOP_RATED,
    classification.clean_post_tokens: classification_sql.POST_TOKENS,
    classification.limit_labelled_posts: classification_sql.VALID_POSTS_PREVIEW,
    classification.index_sentiment_labels: classification_sql.LABEL_INDEX,
    classification.post_tf_idf: classification_sql.POST_TF_IDF,
    classification.lexicon_classifier_metrics: classification_sql.LEXICON_METRICS,
    classification.lexicon_confusion_by_airline: classification_sql.LEXICON_CONFUSION,
    airlines.airline_sentiment_means: airlines_sql.SENTIMENT_MEANS,
    airlines.best_worst_airline: airlines_sql.BEST_AND_WORST,
    airlines.extreme_airline_clauses: airlines_sql.BEST_WORST_CLAUSES,
    airlines.topic_vocabulary: airlines_sql.BEST_WORST_VOCABULARIES,
    airlines.clause_term_counts: airlines_sql.CLAUSE_TERM_COUNTS,
    airlines.stream_daily_airline_sentiment: airlines_sql.DAILY_STANDINGS,
    baskets.mine_baskets: baskets_sql.ITEMSETS_AND_RULES,
    baskets.order_baskets: baskets_sql.ORDER_BASKETS,
    baskets.order_line_audit: baskets_sql.ORDER_LINE_AUDIT,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES,
    baskets.product_pair_counts: baskets_sql.PRODUCT_PAIRS,
    baskets.department_rules: baskets_sql.DEPARTMENT_RULES,
    baskets.basket_recommendations: baskets_sql.BASKET_RECOMMENDATIONS,
    baskets.stream_basket_upsert: baskets_sql.BASKETS_WITH_LINE_COUNTS,
    routes.route_graph_report: routes_sql.ROUTE_GRAPH_REPORT,
    routes.route_edges: routes_sql.ROUTE_EDGES,
    routes.city_degrees: routes_sql.CITY_DEGREES,
    routes.two_hop_paths: routes_sql.TWO_HOP_PATHS,
    routes.paths_via_city: routes_sql.PATHS_VIA_CITY,
    routes.one_stop_reach: routes_sql.ONE_STOP_REACH,
    routes.three_leg_round_trips: routes_sql.THREE_LEG_ROUND_TRIPS,
    routes.route_table_merge: routes_sql.ROUTE_HISTORY,
    routes.stream_city_degrees: routes_sql.CITY_DEGREES,
    routes.city_pagerank: routes_sql.CITY_PAGERANK,
    routes.monthly_pagerank: routes_sql.MONTHLY_PAGERANK,
    routes.fewest_legs_from_hub: routes_sql.SHORTEST_PATHS,
    routes.route_components: routes_sql.ROUTE_COMPONENTS,
    feed.live_sentiment_messages: feed_sql.SENTIMENT_MESSAGES,
    feed.meaningful_words: feed_sql.FILTERED_WORDS,
    feed.lexicon_post_scores: feed_sql.POST_SCORES,
    feed.sentence_sentiment_classes: feed_sql.SENTENCE_CLASSES,
    feed.stream_keyword_posts: feed_sql.KEYWORD_POSTS,
    feed.stream_english_words: feed_sql.ENGLISH_WORDS,
    feed.stream_unique_posts: feed_sql.UNIQUE_POSTS,
    feed.stream_hourly_keyword_sentiment: feed_sql.HOURLY_KEYWORD_SENTIMENT,
    feed.stream_trending_words: feed_sql.TRENDING_WORDS,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def comparisons(spark, request) -> Iterator[dict[Callable, Future]]:
    """Run the selected plans concurrently, since each one leaves most cores idle on small tables."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    plans = [case["plan"] for case in cases if case["comparisons"] == request.param]

    def compare(plan: Callable) -> None:
        assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_PLAN[plan])

    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(compare, plan) for plan in plans}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()
