"""DuckDB SQL reference queries for the plans in :mod:`tallyworks.plans.baskets` with exact results."""


def _build_mining_ctes(item_col: str) -> str:
    """Build the ``bought``, ``baskets``, ``itemsets`` and ``rules`` CTEs for a column of ``products``."""
    return f"""
bought AS MATERIALIZED (
    SELECT order_id, {item_col} AS item, count(*) AS n_lines
    FROM order_products JOIN products USING (product_id) WHERE {item_col} IS NOT NULL GROUP BY ALL
),
baskets AS MATERIALIZED (
    SELECT order_id, list_sort(list(item)) AS items, sum(n_lines)::BIGINT AS n_lines
    FROM bought GROUP BY order_id
),
occurrences (order_id, items) AS (
    SELECT order_id, [item] FROM bought
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT count(*) FROM baskets)
    UNION ALL
    SELECT order_id, list_append(items, item) FROM occurrences JOIN bought USING (order_id)
    WHERE item > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, item) >= (SELECT count(*) FROM baskets)
),
itemsets AS MATERIALIZED (
    SELECT items, count(*) AS freq, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM occurrences GROUP BY items
),
splits AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, freq, support
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets)
),
rules AS (
    SELECT splits.*, splits.freq / given.freq AS confidence, splits.freq / given.freq / alone.support AS lift
    FROM splits
    JOIN itemsets given ON given.items = antecedent
    JOIN itemsets alone ON alone.items = [consequent]
    WHERE 100 * splits.freq >= 22 * given.freq
)"""


_PRODUCT_CTES = f"WITH RECURSIVE {_build_mining_ctes('product_name')}"

ORDER_BASKETS = f"{_PRODUCT_CTES} SELECT order_id, items AS names, len(items)::INT AS size FROM baskets"

BASKETS_WITH_LINE_COUNTS = (
    f"{_PRODUCT_CTES} SELECT order_id, items AS names, n_lines FROM baskets"
)

ORDER_LINE_AUDIT = """
SELECT order_id, count(*) AS n_lines,
       count(*) FILTER (o.product_id IS NULL) AS n_no_product,
       count(*) FILTER (o.product_id IS NOT NULL AND p.product_id IS NULL) AS n_unknown,
       count(*) FILTER (p.product_id IS NOT NULL AND product_name IS NULL) AS n_unnamed,
       count(product_name) - count(DISTINCT product_name) AS n_repeats,
       count(DISTINCT product_name) AS size
FROM order_products o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY order_id
"""

FREQUENT_ITEMSETS = f"""
{_PRODUCT_CTES}
SELECT s.items AS names, len(s.items)::INT AS size, s.freq, s.support,
       count(*) FILTER (above.freq = s.freq) = 0 AS closed, count(above.freq) = 0 AS maximal
FROM itemsets s
LEFT JOIN itemsets above ON len(above.items) > len(s.items) AND list_has_all(above.items, s.items)
GROUP BY s.items, s.freq, s.support
"""

ASSOCIATION_RULES = f"{_PRODUCT_CTES} SELECT * FROM rules"

ITEMSETS_AND_RULES = f"""
{_PRODUCT_CTES}
SELECT 'itemset' AS kind, items AS names, []::VARCHAR[] AS consequent,
       '[' || array_to_string(items, ',') || ']' AS pattern, freq, NULL::DOUBLE AS confidence
FROM itemsets
UNION ALL
SELECT 'rule', antecedent, [consequent],
       '[' || array_to_string(antecedent, ',') || ']=>[' || consequent || ']', freq, confidence
FROM rules
"""

DEPARTMENT_RULES = f"""
WITH RECURSIVE {_build_mining_ctes("department_id")}
SELECT antecedent, consequent, freq, confidence FROM rules
"""

PRODUCT_PAIRS = f"""
{_PRODUCT_CTES},
counted AS (SELECT order_id, item, count(*) OVER (PARTITION BY item) AS n FROM bought)
SELECT a.item AS name_a, b.item AS name_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 2
"""

BASKET_RECOMMENDATIONS = f"""
{_PRODUCT_CTES}
SELECT order_id,
       (row_number() OVER (PARTITION BY order_id ORDER BY max(confidence) DESC, consequent))::INT AS rank,
       consequent AS product_name, max(confidence) AS confidence
FROM baskets JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY order_id, consequent
QUALIFY rank <= 3
"""
