"""Train, tune and apply sentiment classifiers with MLlib.

Each example has a ``label`` and the hash ``buckets`` of its tokens. No model discards any tokens.

Logistic regression uses one feature per bucket seen in training. Unseen buckets would get zero weight anyway, so
the model is equivalent to one over the full hash space, but each task's gradient covers only the observed
buckets. Decision trees and neural networks store examples as dense rows, so their buckets are rehashed into
``width`` dimensions.

For large vocabularies, :mod:`tallyworks.operators.regression_search` runs the elastic-net fits of a grid search.
It produces the same weights without collecting full gradients.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, explode

from tallyworks.functions.sentiment import LABELS, label_to_index, index_to_label
from tallyworks.operators.labelled_posts import N_FOLDS, SEED
from tallyworks.operators.regression_search import compute_validation_f1
from tallyworks.parallelism import concurrently
from tallyworks.workspace import cached

REGRESSION_ITERATIONS = 10
MAX_DENSE_FEATURES = 1024
# Fitting a tree caches four bytes per feature per row, regardless of how sparse the row is.
DENSE_CELLS_PER_TASK = 1 << 24
# Tasks per core at which a single fit saturates the cluster and concurrent fits would only add cache pressure.
FULL_LOAD = 2
# The largest vocabulary size MLlib accepts. Hashing already bounds the number of buckets.
MAX_VOCAB_SIZE = 2**31 - 1
# Each task returns a dense gradient per iteration, which must stay small relative to the task's input.
MIN_ROWS_PER_TASK = 10_000
# Tree aggregation at this depth reduces a million task gradients to about thirty before they reach the driver.
GRADIENT_TREE_DEPTH = 4
# Up to this many features, a gradient is at most 0.4 MB and is faster to collect than to shard.
NARROW_VOCABULARY = 1 << 14
# Declares all three classes, even if one is missing from the training data.
TARGET_METADATA = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}


@dataclass(frozen=True)
class LogisticRegressionConfig:
    """Multiclass logistic regression with an elastic-net penalty, on term counts or TF-IDF weights."""

    reg_param: float
    elastic_net: float
    use_idf: bool = False
    model: ClassVar[str] = "logistic_regression"
    width: ClassVar[None] = None

    def __str__(self) -> str:
        return f"{self.reg_param}/{self.elastic_net}"

    @property
    def penalties(self) -> tuple[float, float]:
        """The L1 and L2 regularization strengths."""
        return (
            self.elastic_net * self.reg_param,
            (1 - self.elastic_net) * self.reg_param,
        )

    @property
    def is_sparse_on_counts(self) -> bool:
        return self.reg_param > 0 and 0 < self.elastic_net <= 1 and not self.use_idf

    def stages(self, n_features: int) -> list[Estimator]:
        regression = LogisticRegression(
            featuresCol="weights" if self.use_idf else "features",
            labelCol="target",
            family="multinomial",
            maxIter=REGRESSION_ITERATIONS,
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            aggregationDepth=GRADIENT_TREE_DEPTH,
        )
        return (
            [IDF(inputCol="features", outputCol="weights"), regression]
            if self.use_idf
            else [regression]
        )


@dataclass(frozen=True)
class DecisionTreeConfig:
    """A decision tree using Gini impurity. Predictions include each row's ``leaf`` index."""

    max_depth: int
    width: int = MAX_DENSE_FEATURES
    model: ClassVar[str] = "decision_tree"

    def __str__(self) -> str:
        return str(self.max_depth)

    def stages(self, n_features: int) -> list[Estimator]:
        return [
            DecisionTreeClassifier(
                labelCol="target", leafCol="leaf", maxDepth=self.max_depth, seed=SEED
            )
        ]


@dataclass(frozen=True)
class NeuralNetConfig:
    """A feed-forward neural network with one hidden layer."""

    hidden_units: int = 16
    iterations: int = 25
    width: int = MAX_DENSE_FEATURES
    model: ClassVar[str] = "neural_network"

    def __str__(self) -> str:
        return f"{self.hidden_units}/{self.iterations}"

    def stages(self, n_features: int) -> list[Estimator]:
        layers = [n_features, self.hidden_units, len(LABELS)]
        return [
            MultilayerPerceptronClassifier(
                labelCol="target", layers=layers, maxIter=self.iterations, seed=SEED
            )
        ]


ModelConfig = LogisticRegressionConfig | DecisionTreeConfig | NeuralNetConfig

# Hyperparameter grids: regularization strength and L1 ratio for the regression, maximum depth for the tree.
REGRESSION_GRID = tuple(
    LogisticRegressionConfig(reg_param, l1_ratio)
    for reg_param in (0.1, 0.01)
    for l1_ratio in (0.2, 0.8)
)
TREE_GRID = (DecisionTreeConfig(2), DecisionTreeConfig(4))
DEFAULT_REGRESSION = LogisticRegressionConfig(0.01, 0.2)
TF_IDF_REGRESSION = LogisticRegressionConfig(0.01, 0.2, use_idf=True)


@dataclass(frozen=True)
class CrossValidationResult:
    """The weighted F1 of one model config on each fold, after training on the other folds.

    A fold's score is ``None`` if its validation set or its training set is empty.
    """

    setting: ModelConfig
    fold_f1: list[float | None]

    @property
    def mean_f1(self) -> float | None:
        scores = [f1 for f1 in self.fold_f1 if f1 is not None]
        return fmean(scores) if scores else None


def select_best_result(
    results: Sequence[CrossValidationResult],
) -> CrossValidationResult:
    return max(results, key=lambda result: result.mean_f1 or 0.0)


def fit(training: DataFrame, setting: ModelConfig) -> PipelineModel:
    """Fit one model config on all of ``training``."""
    with _vectorize_training_data(training, setting.width) as training_data:
        return training_data.fit_pipeline(setting)


def cross_validate(
    training: DataFrame, grid: Sequence[ModelConfig]
) -> list[CrossValidationResult]:
    """Cross-validate configs of a single model type, using the folds in the ``fold`` column."""
    with _vectorize_training_data(training, grid[0].width) as training_data:
        return training_data.cross_validate(grid)


def tune(
    training: DataFrame, grid: Sequence[ModelConfig]
) -> tuple[ModelConfig, PipelineModel]:
    """Select the config with the best cross-validated F1 and refit it on all of ``training``."""
    with _vectorize_training_data(training, grid[0].width) as training_data:
        best_config = select_best_result(training_data.cross_validate(grid)).setting
        return best_config, training_data.fit_pipeline(best_config)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``buckets`` with the ``prediction``, its ``probability`` and the ``probabilities`` of all labels."""
    scored = model.transform(examples).withColumn(
        "probabilities", vector_to_array("probability")
    )
    return scored.select(
        *(name for name in examples.columns if name != "buckets"),
        index_to_label(col("prediction")).alias("prediction"),
        array_max("probabilities").alias("probability"),
        "probabilities",
        *([col("leaf").cast("int")] if "leaf" in scored.columns else []),
    )


@dataclass(frozen=True)
class _TrainingData:
    """Training vectors that are computed once and reused by every fit in a grid search."""

    vectorizer: CountVectorizerModel | HashingTF
    n_features: int
    vectors: DataFrame
    fills_cluster: bool

    def fit_pipeline(self, setting: ModelConfig) -> PipelineModel:
        return PipelineModel(
            [self.vectorizer, *self._fit(setting, self.vectors).stages]
        )

    def cross_validate(
        self, grid: Sequence[ModelConfig]
    ) -> list[CrossValidationResult]:
        """Score each config per fold. MLlib's ``CrossValidator`` hides per-fold scores and runs folds sequentially."""
        non_empty_folds = {
            row.fold for row in self.vectors.select("fold").distinct().collect()
        }
        folds = [
            fold
            for fold in range(N_FOLDS)
            if fold in non_empty_folds and non_empty_folds - {fold, None}
        ]
        runs = list(product(grid, folds))
        all_sparse = all(
            isinstance(setting, LogisticRegressionConfig)
            and setting.is_sparse_on_counts
            for setting in grid
        )
        should_batch = runs and all_sparse and self.n_features > NARROW_VOCABULARY
        f1_by_run = dict(
            zip(
                runs,
                self._score_together(runs) if should_batch else self._score_each(runs),
            )
        )
        return [
            CrossValidationResult(
                setting, [f1_by_run.get((setting, fold)) for fold in range(N_FOLDS)]
            )
            for setting in grid
        ]

    def _score_together(
        self, runs: Sequence[tuple[LogisticRegressionConfig, int]]
    ) -> list[float]:
        run_params = [(*setting.penalties, fold) for setting, fold in runs]
        return compute_validation_f1(
            self.vectors, self.n_features, run_params, REGRESSION_ITERATIONS
        )

    def _score_each(self, runs: Sequence[tuple[ModelConfig, int]]) -> list[float]:
        def score_run(run: tuple[ModelConfig, int]) -> float:
            setting, fold = run
            is_validation = col("fold") == fold
            scored = self._fit(setting, self.vectors.filter(~is_validation)).transform(
                self.vectors.filter(is_validation)
            )
            return MulticlassClassificationEvaluator(
                labelCol="target", metricName="f1"
            ).evaluate(scored)

        return (
            list(map(score_run, runs))
            if self.fills_cluster
            else concurrently(self.vectors.sparkSession, score_run, runs)
        )

    def _fit(self, setting: ModelConfig, vectors: DataFrame) -> PipelineModel:
        return Pipeline(stages=setting.stages(self.n_features)).fit(vectors)


@contextmanager
def _vectorize_training_data(
    training: DataFrame, width: int | None
) -> Iterator[_TrainingData]:
    column_params = {"inputCol": "buckets", "outputCol": "features"}
    if width:
        vectorizer = HashingTF(numFeatures=width, **column_params)
        n_features = width
    else:
        distinct_buckets = (
            training.select(explode("buckets").alias("bucket"))
            .distinct()
            .selectExpr("array(bucket) AS buckets")
        )
        vectorizer = CountVectorizer(vocabSize=MAX_VOCAB_SIZE, **column_params).fit(
            distinct_buckets
        )
        n_features = len(vectorizer.vocabulary)
    n_rows = training.count()
    if not n_rows or not n_features:
        raise ValueError("There are no training rows with any token to learn from.")
    vectors = vectorizer.transform(training).select(
        col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": n_features}}
        ),
        label_to_index(col("label"))
        .cast("double")
        .alias("target", metadata=TARGET_METADATA),
        *(["fold"] if "fold" in training.columns else []),
    )
    n_tasks = math.ceil(n_rows / max(n_features, MIN_ROWS_PER_TASK))
    n_dense_tasks = math.ceil(n_rows * (width or 0) / DENSE_CELLS_PER_TASK)
    n_cores = training.sparkSession.sparkContext.defaultParallelism
    # Input splits are based on compressed size, which does not reflect the size of the dense rows.
    needs_repartition = n_dense_tasks > min(n_tasks, n_cores)
    with cached(
        vectors.repartition(n_dense_tasks)
        if needs_repartition
        else vectors.coalesce(n_tasks)
    ) as cached_vectors:
        yield _TrainingData(
            vectorizer, n_features, cached_vectors, n_dense_tasks >= FULL_LOAD * n_cores
        )
