import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, length, lit, when

from tallyworks.operators import itemsets, product_pairs, skew
from tallyworks.operators.baskets import build_baskets
from tallyworks.operators.itemsets import (
    mine,
    mine_sampled_itemsets,
    compute_sample_size,
)
from tallyworks.operators.product_pairs import count_pairs
from tallyworks.operators.rules import derive_rules
from tallyworks.plans import baskets_sql
from tallyworks.plans import baskets as plans
from tests.odd_rows import write_dataset
from tests.support import assert_matches_sql, assert_rows, create_df, measure_shuffle


@pytest.fixture(params=[itemsets.BROADCAST_BYTES, 0], ids=["broadcast", "salted"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(itemsets, "BROADCAST_BYTES", request.param)


def create_baskets_df(spark, baskets):
    rows = [(order_id, sorted(set(items))) for order_id, items in enumerate(baskets)]
    return create_df(spark, "order_id bigint, items array<string>", rows)


def write_orders_dataset(data_dir, orders, product_names):
    lines = [
        (order, product, None, None)
        for order, products in orders.items()
        for product in products
    ]
    return write_dataset(
        data_dir,
        {
            "order_products": lines,
            "products": [(*row, None, None) for row in product_names],
        },
    )


@pytest.mark.usefixtures("everything_is_hot", "either_join")
@pytest.mark.parametrize(
    "last_pass",
    [0, 3**8 - 1, 3**8],
    ids=["level by level", "late last pass", "early last pass"],
)
def test_mining_matches_brute_force_subset_counts(spark, monkeypatch, last_pass):
    monkeypatch.setattr(itemsets, "LAST_PASS_SUBSETS", last_pass)
    rng = random.Random(4)
    baskets = [
        set(rng.choices(["", *"aaabbcdefg"], k=rng.randint(1, 7))) for _ in range(300)
    ]
    subset_counts = Counter(
        s
        for items in baskets
        for size in range(1, 8)
        for s in combinations(sorted(items), size)
    )
    mined = mine(create_baskets_df(spark, baskets), 0.03)
    assert_rows(
        mined.frequent,
        [(list(items), freq) for items, freq in subset_counts.items() if freq >= 9],
    )


@pytest.mark.usefixtures("either_join")
def test_support_and_confidence_thresholds_are_inclusive(spark):
    baskets = ["ab"] * 11 + ["a"] * 39 + ["c"] * 7 + ["d"] * 6 + ["e"] * 637
    mined = mine(create_baskets_df(spark, baskets))
    assert_rows(
        mined.frequent,
        [(["a"], 50), (["b"], 11), (["a", "b"], 11), (["c"], 7), (["e"], 637)],
    )
    assert_rows(
        derive_rules(mined).drop("support"),
        [(["a"], "b", 11, 0.22), (["b"], "a", 11, 1.0)],
    )


def test_one_basket_with_hundreds_of_frequent_items(spark):
    items = [f"item{i}" for i in range(600)]
    mined = mine(
        create_baskets_df(spark, [items, *([item] for item in items)]),
        min_support=0.002,
    )
    assert_rows(mined.frequent, [([item], 2) for item in items])


def test_baskets_without_a_frequent_pair_are_not_shuffled(spark):
    rng = random.Random(5)
    baskets = [[str(item) for item in rng.sample(range(50), 5)] for _ in range(5000)]
    baskets_df = create_baskets_df(spark, baskets).coalesce(1)
    expected = [
        ([item], freq)
        for item, freq in Counter(item for items in baskets for item in items).items()
    ]
    shuffle_metrics = measure_shuffle(
        spark, lambda: assert_rows(mine(baskets_df, 0.05).frequent, expected)
    )
    assert shuffle_metrics.n_rows < len(baskets) / 2


def test_mining_counts_null_empty_and_duplicate_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "LAST_PASS_SUBSETS", 0)
    rows = [
        (1, ["", "a", "b"]),
        (1, ["", "a", "b"]),
        (None, ["a", "b", "c"]),
        (2, []),
        (3, None),
    ]
    mined = mine(create_df(spark, "order_id bigint, items array<string>", rows), 0.4)
    empty_name_itemsets = [
        (items, 2) for items in ([""], ["", "a"], ["", "b"], ["", "a", "b"])
    ]
    assert_rows(
        mined.frequent, [(["a"], 3), (["b"], 3), (["a", "b"], 3), *empty_name_itemsets]
    )
    assert mined.n_baskets == 5


def test_sampled_support_estimates_are_within_error_bounds(spark):
    rates = {"a": 0.4, "b": 0.1, "c": 0.035, "d": 0.013, "e": 0.007}
    item_exprs = [
        when(F.abs(F.hash("id", lit(item)) / 2**31) < rate, item)
        for item, rate in rates.items()
    ]
    items = explode(array_compact(array(*item_exprs, col("id").cast("string"))))
    order_items = spark.range(600_000).select(
        col("id").alias("order_id"), items.alias("item")
    )

    def collect_supports(mined):
        return {tuple(row.items): row.support for row in mined.with_support().collect()}

    sampled = mine_sampled_itemsets(order_items)
    estimates = collect_supports(sampled)
    exact = collect_supports(mine(build_baskets(order_items), 0.0075))
    assert sampled.n_baskets < 300_000
    assert (
        {items for items, support in exact.items() if support >= 0.0125}
        <= set(estimates)
        <= set(exact)
    )
    assert all(
        value == pytest.approx(exact[items], rel=0.1, abs=0.0025)
        for items, value in estimates.items()
    )
    assert (
        collect_supports(mine_sampled_itemsets(order_items.repartition(3))) == estimates
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_basket_upsert_preserves_names_and_line_counts_for_skewed_orders(
    spark, odd_dir
):
    assert_matches_sql(
        plans.stream_basket_upsert(spark, odd_dir),
        odd_dir,
        baskets_sql.BASKETS_WITH_LINE_COUNTS,
    )


def test_approximate_mining_is_exact_for_small_input(spark, odd_dir):
    exact_sql = f"SELECT names, support AS support_estimate FROM ({baskets_sql.FREQUENT_ITEMSETS})"
    assert_matches_sql(
        plans.frequent_itemsets_approx(spark, odd_dir), odd_dir, exact_sql
    )


def test_sample_size_increases_with_lower_support_and_error_tolerance():
    assert compute_sample_size(0.01) == pytest.approx(191_300, abs=100)
    assert (
        compute_sample_size(0.05)
        < compute_sample_size(0.01)
        < compute_sample_size(0.01, slack=0.1)
        < compute_sample_size(0.001)
    )


@pytest.mark.parametrize(
    "further",
    [
        [],
        [
            [*range(90, 120), *range(200_000, 300_000)],
            range(70),
            *([n, n + 200_000] for n in range(1000, 9000)),
        ],
    ],
    ids=["one giant", "two giants"],
)
def test_count_pairs_handles_large_and_oversized_baskets(spark, further):
    baskets = [
        *map(
            set,
            [
                range(100_000),
                range(70),
                range(30, 100),
                [3, 99],
                [100_000, 100_001],
                *further,
            ],
        )
    ]
    lines = create_df(
        spark,
        "order_id int, product_id int",
        [(n, p) for n, items in enumerate(baskets) for p in items],
    )
    products = spark.range(300_000).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    order_ids = {
        str(p): {n for n, items in enumerate(baskets) if p in items} for p in range(120)
    }
    expected = [
        (
            a,
            b,
            n_both,
            len(order_ids[a]),
            len(order_ids[b]),
            n_both * len(baskets) / (len(order_ids[a]) * len(order_ids[b])),
        )
        for a, b in combinations(sorted(order_ids), 2)
        if (n_both := len(order_ids[a] & order_ids[b])) >= 2
    ]
    assert_rows(count_pairs(lines, products), expected)


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize(
    "giants", [[], [[0, 1, *range(5000, 6000)]]], ids=["no giant", "one giant"]
)
def test_single_occurrence_pairs_are_shuffled_once(spark, giants):
    # Use the rows and columns of a grid as baskets: each product occurs in two baskets, but no pair does.
    size = 50
    grid = [
        *(range(n * size, (n + 1) * size) for n in range(size)),
        *(range(n, size**2, size) for n in range(size)),
    ]
    baskets = [*grid, [2, 3], *giants]
    lines = create_df(
        spark,
        "order_id int, product_id int",
        [(n, p) for n, items in enumerate(baskets) for p in items],
    )
    products = spark.range(6000).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    pairs = count_pairs(lines, products).select("name_a", "name_b", "n_both")
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: assert_rows(pairs, [("2", "3", 2), *[("0", "1", 2)] * len(giants)]),
    )
    assert shuffle_metrics.n_rows < 1.5 * len(grid) * size * (size - 1) / 2


@pytest.mark.parametrize(
    ("giant_items", "broadcast_cells"),
    [
        (product_pairs.GIANT_ITEMS, skew.BROADCAST_CELLS),
        (2, skew.BROADCAST_CELLS),
        (2, 0),
    ],
    ids=["no giants", "giants broadcast", "giants salted"],
)
def test_count_pairs_handles_null_duplicate_and_empty_values(
    spark, monkeypatch, giant_items, broadcast_cells
):
    monkeypatch.setattr(product_pairs, "GIANT_ITEMS", giant_items)
    monkeypatch.setattr(skew, "BROADCAST_CELLS", broadcast_cells)
    orders = {
        1: [1, 1, 2, 3, 4],
        2: [3, 2, 5, None],
        3: [4, 2, 99],
        4: [5, None],
        5: [6],
        None: [1, 2],
    }
    lines = create_df(
        spark,
        "order_id int, product_id int",
        [(n, p) for n, items in orders.items() for p in items],
    )
    product_names = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        (4, ""),
        (5, None),
        (6, "c"),
        (None, "d"),
    ]
    products = create_df(spark, "product_id int, product_name string", product_names)
    # Product 2 has a duplicate row, which duplicates its pairs without changing their counts.
    assert_rows(
        count_pairs(lines, products),
        [("a", "b", 3, 3, 4, 1.25), ("", "b", 2, 2, 4, 1.25)] * 2,
    )


def test_count_pairs_shuffles_orders_once_and_prunes_only_single_occurrence_names(
    spark,
):
    orders = {
        **{order: [0, 1] for order in range(5000)},
        -1: [0, 1, 2],
        -2: [3, 4],
        None: [0, 1, *range(5, 100)],
    }
    lines = create_df(
        spark,
        "order_id int, product_id int",
        [(n, p) for n, items in orders.items() for p in items],
    )
    products = spark.range(100).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    expected = [("0", "1", 5002, 5002, 5002, 5003 / 5002)]
    shuffle_metrics = measure_shuffle(
        spark, lambda: assert_rows(count_pairs(lines, products), expected)
    )
    assert shuffle_metrics.n_rows < 1.5 * len(orders)


def test_count_pairs_returns_no_rows_for_empty_input(spark):
    assert_rows(
        count_pairs(
            create_df(spark, "order_products", []),
            create_df(spark, "products", [(1, "a", 1, 1)]),
        ),
        [],
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.basket_recommendations, baskets_sql.BASKET_RECOMMENDATIONS),
        (plans.association_rules, baskets_sql.ASSOCIATION_RULES),
    ],
    ids=["recommendations", "rules"],
)
def test_product_names_are_not_shuffled_with_orders(spark, tmp_path, plan, sql):
    rng = random.Random(6)
    # Use random hex digits as long synthetic names that resist compression.
    product_names = [(product, rng.randbytes(200).hex()) for product in range(1000)]
    orders = {
        order: [*rng.sample(range(4), 2), *rng.sample(range(4, 1000), 3)]
        for order in range(5000)
    }
    data_dir = write_orders_dataset(tmp_path, orders, product_names)
    shuffle_metrics = measure_shuffle(
        spark, lambda: assert_matches_sql(plan(spark, data_dir), data_dir, sql)
    )
    assert shuffle_metrics.n_bytes < len(orders) * len(product_names[0][1])


def test_hash_collisions_do_not_merge_product_names(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    assert_matches_sql(
        plans.basket_recommendations(spark, odd_dir),
        odd_dir,
        baskets_sql.BASKET_RECOMMENDATIONS,
    )


def test_rules_handle_null_duplicate_and_empty_values(spark, tmp_path):
    orders = {
        1: [1, 1, 2, 3, 4],
        2: [3, 2, 5, None],
        3: [4, 2, 99],
        4: [5, None],
        5: [6],
        None: [2],
    }
    product_names = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        (4, ""),
        (5, None),
        (6, "c"),
        (None, "d"),
    ]
    data_dir = write_orders_dataset(tmp_path, orders, product_names)
    expected_recommendations = [
        (2, 1, "", 0.5),
        (3, 1, "a", 0.5),
        (None, 1, "", 0.5),
        (None, 2, "a", 0.5),
    ]
    assert_rows(plans.basket_recommendations(spark, data_dir), expected_recommendations)
    rules = (
        plans.association_rules(spark, data_dir)
        .filter("consequent = 'b'")
        .drop("consequent")
    )
    assert_rows(
        rules,
        [
            ([""], 2, 0.4, 1.0, 1.25),
            (["a"], 2, 0.4, 1.0, 1.25),
            (["", "a"], 1, 0.2, 1.0, 1.25),
        ],
    )


@pytest.mark.parametrize(
    "plan", [plans.basket_recommendations, plans.association_rules]
)
def test_empty_dataset_produces_no_rules(spark, tmp_path, plan):
    assert_rows(plan(spark, write_orders_dataset(tmp_path, {}, [])), [])


def test_quarantined_line_counts_match_audit(spark, odd_dir, tmp_path):
    audit = plans.order_line_audit(spark, odd_dir, str(tmp_path / "lines")).collect()
    reason_counts = (
        spark.read.parquet(str(tmp_path / "lines")).groupBy("reason").count()
    )
    expected = [
        (reason, sum(row[f"n_{reason}"] for row in audit))
        for reason in ("no_product", "unknown", "unnamed")
    ]
    assert_rows(reason_counts, expected)
