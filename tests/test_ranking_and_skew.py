import random
from string import digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    format_string,
    spark_partition_id,
    translate,
)

from tallyworks.operators import skew
from tallyworks.operators.features import get_lowercase_stop_words
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.ranking import (
    newest_per_key,
    with_row_number,
    top_k,
    top_k_per_group,
)
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.sources.dataset import read_table
from tests.support import assert_rows, create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("groups", [[], ["side"]])
def test_row_numbers_are_consecutive_across_partitions(spark, groups):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), f"w{i}", rng.choice([1, 1, 1, 2, 9])) for i in range(3000)
    ]
    numbered_df = with_row_number(
        create_df(spark, "side string, word string, n int", rows),
        [desc("n"), "word"],
        "i",
        groups,
        5,
    )
    grouped_rows = (
        [[row for row in rows if row[0] == side] for side in "ab"] if groups else [rows]
    )
    sorted_groups = (
        sorted(group, key=lambda row: (-row[2], row[1])) for group in grouped_rows
    )
    assert_rows(
        numbered_df,
        [(*row, i) for group in sorted_groups for i, row in enumerate(group, start=5)],
    )


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(1000), [desc("id")], 2)
    assert_rows(top_df, [(1, 999), (2, 998)])
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(1000).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert_rows(top_df, [(0, 1, 998), (0, 2, 996), (1, 1, 999), (1, 2, 997)])
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(top_df).splitlines()
    )


def test_newest_per_key_treats_null_version_as_oldest(spark):
    df = create_df(
        spark,
        "key int, at int, tie int",
        [(1, None, 9), (1, 0, 1), (1, 0, 2), (None, None, 0)],
    )
    assert_rows(
        newest_per_key(df, ["key"], ["at", "tie"]), [(1, 0, 2), (None, None, 0)]
    )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 40 + [2, 3, 3] + [None] * 9 + [4] * 9
    skewed_df = create_df(
        spark, "key int, place int", [(key, i // 2) for i, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key int, name string", [(1, "hot"), (3, "cold"), (5, "unused")]
    )
    assert_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew.salted_join(create_df(spark, "id int", [(1,)]), spark.range(3), ["id"])


@pytest.mark.usefixtures("everything_is_hot", "without_coalescing")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined_df = skew.salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
    assert max_partition_size(joined_df) < 6_000


@pytest.mark.usefixtures("everything_is_hot", "without_coalescing")
@pytest.mark.parametrize("scorer", ["model", "joined word list"])
def test_scoring_distributes_heavily_duplicated_post_across_partitions(
    spark, odd_dir, scorer
):
    word_lists_df = read_table(spark, odd_dir, "word_lists")
    if scorer == "model":
        classifier = SentimentModel.train(
            read_table(spark, odd_dir, "airline_posts"),
            get_lowercase_stop_words(word_lists_df),
        )
    else:
        classifier = Lexicon(word_lists_df, max_inline_words=0)
    post_ids_df = spark.range(9000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS post_id"
    )
    text = translate(format_string("good %d", "post_id"), digits, "abcdefghij")
    scored_df = classifier.classify_sentences(
        post_ids_df.withColumn("sentences", array(text))
    )
    assert max_partition_size(scored_df.filter("size(classes) = 1")) < 2700


@pytest.mark.parametrize(("n_cells", "broadcast"), [(6, True), (5, False)])
@pytest.mark.usefixtures("everything_is_hot")
def test_lookup_join_broadcasts_only_within_threshold(
    spark, monkeypatch, n_cells, broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_CELLS", n_cells)
    joined_df = skew.lookup_join(
        spark.range(2, 5),
        spark.range(3).withColumn("twice", 2 * col("id")),
        ["id"],
        "left",
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert_rows(joined_df, [(2, 4), (3, None), (4, None)])


@pytest.mark.usefixtures("everything_is_hot")
def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left_df = create_df(
        spark, "key int, a int", [(1, a) for a in range(40)] + [(2, 0), (3, 0)]
    )
    right_df = create_df(
        spark,
        "key int, b int",
        [(1, b) for b in range(25)] + [(2, b) for b in range(7)],
    )
    key_counts_df = create_df(
        spark, "key int, n_left int, n_right int", [(1, 40, 25), (2, 0, 7)]
    )
    joined_df = skew.tiled_join(left_df, right_df, "key", key_counts_df)
    assert_rows(joined_df, collect_sorted_rows(left_df.join(right_df, "key")))
    assert max_partition_size(joined_df) < 250
