"""Quality classifier: a sparse ensemble of weighted rules over text statistics.

Follows RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the
root of a shallow tree is a candidate rule, and a lasso selects and weights the useful ones. The result is a single
human-readable column expression that Spark can compile.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from tallyworks.llm.documents import bounded_sample, document_id, materialize
from tallyworks.llm.text_statistics import text_statistics

# Maps each ratio feature to its (numerator, denominator) counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}
STATISTICS = ("n_words", *RATIOS)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


def describe_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` features of each row's full text. All are 0 for null or blank text.

    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    counts = docs.select(
        document_id(), text_statistics("text", style=True).alias("counts")
    )
    ratios = (
        f"counts.{numer} / greatest(counts.{denom}, 1) AS {name}"
        for name, (numer, denom) in RATIOS.items()
    )
    return counts.selectExpr("doc_id", "double(counts.n_words) AS n_words", *ratios)


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        feature_cols: Sequence[str] = STATISTICS,
        max_examples: int = 20_000,
        n_trees: int = 24,
        max_conditions: int = 3,
        l1_penalty: float = 0.001,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Train on rows with ``feature_cols`` and a ``label`` of 0 or 1, dropping rows where any of these is null.

        Duplicate rows count once, and training uses a seeded sample of at most ``max_examples``. If a class is
        missing, as in an empty table, the model has no rules and always predicts the smoothed positive rate.
        """
        valid_rows = (
            labelled.filter(col("label").isin(0, 1))
            .select("label", *feature_cols)
            .dropna()
        )
        examples = materialize(
            bounded_sample(valid_rows, max_examples, seed), "quality-examples"
        )
        n_rows, n_positive = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        intercept_only = cls(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})
        if n_positive in (0, n_rows):
            return intercept_only

        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_conditions, maxBins=256, seed=seed
        )
        trees = forest.fit(
            _with_features(examples, [f"`{name}`" for name in feature_cols])
        ).trees
        rules = sorted(
            {
                rule
                for tree in trees
                for rule in _extract_tree_rules(
                    tree._call_java("rootNode"), feature_cols, ()
                )
            }
        )
        if not rules:
            return intercept_only
        lasso = LogisticRegression(
            elasticNetParam=1.0, regParam=l1_penalty, standardization=False, maxIter=60
        )
        model = lasso.fit(
            _with_features(examples, [_rule_to_sql(rule) for rule in rules])
        )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def log_odds_sql(self) -> str:
        """Return the log-odds as an SQL expression, with rules ordered by descending absolute weight."""
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        terms = (
            f"if({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in sorted_rules
        )
        return "\n+ ".join([f"{self.intercept!r}D", *terms])

    def probability(self) -> Column:
        """Compute the probability of label 1 from the feature columns. A rule on a null feature does not match."""
        return 1 / (1 + exp(-expr(self.log_odds_sql())))


def _with_features(examples: DataFrame, expressions: Sequence[str]) -> DataFrame:
    values = ", ".join(f"double({expression})" for expression in expressions)
    return examples.select(
        "label", array_to_vector(expr(f"array({values})")).alias("features")
    )


def _extract_tree_rules(
    node: JavaObject, feature_cols: Sequence[str], parent_rule: Rule
) -> Iterator[Rule]:
    """Yield one rule per descendant of ``node``, made up of the split conditions on the path to it."""
    if node.numDescendants() == 0:
        return
    feature = feature_cols[node.split().featureIndex()]
    threshold = node.split().threshold()
    for child, comparison in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        inherited = (
            condition
            for condition in parent_rule
            if condition[:2] != (feature, comparison)
        )
        rule = tuple(sorted([*inherited, Condition(feature, comparison, threshold)]))
        yield rule
        yield from _extract_tree_rules(child, feature_cols, rule)


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"`{feature}` {comparison} {threshold!r}D"
        for feature, comparison, threshold in rule
    )
