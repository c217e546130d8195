import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tallyworks.functions.sentiment import LABELS
from tallyworks.operators import classifiers, regression_search
from tallyworks.operators.orthant_descent import OwlqnOptimizer
from tallyworks.parallelism import concurrently
from tallyworks.plans import classification as plans
from tests.support import create_df

EXAMPLES_SCHEMA = "label string, fold int, buckets array<string>"


def make_noisy_examples(n_rows: int, labels=LABELS, folds=(0, 1, 2)) -> list[tuple]:
    """Generate rows with a shared feature bucket, a label-correlated bucket, and rare buckets that may repeat."""
    rng, rows = random.Random(7), []
    for _ in range(n_rows):
        label = rng.choice([*labels, labels[0]])
        rare_buckets = [
            str(int(rng.paretovariate(0.4)) % 700) for _ in range(rng.randrange(9))
        ]
        rows.append(
            (
                label,
                rng.choice(folds),
                ["shared", rng.choice([*LABELS, label, label]), *rare_buckets],
            )
        )
    return rows


def wide_examples(spark):
    """Create examples with 59,999 buckets that occur once each and three that perfectly predict the label."""
    label_expr = f"get(array{LABELS}, int(id % 3))"
    buckets_expr = f"array({label_expr}, string(id))"
    return spark.range(1, 60_000).selectExpr(
        f"{label_expr} AS label",
        "int(id DIV 3 % 3) AS fold",
        f"{buckets_expr} AS buckets",
    )


def test_sharded_fit_weights_match_mllib(spark, monkeypatch):
    monkeypatch.setattr(regression_search, "FEATURES_PER_SHARD", 100)
    monkeypatch.setattr(classifiers, "MIN_ROWS_PER_TASK", 500)
    runs = [(params, i % 3) for i, params in enumerate(classifiers.REGRESSION_GRID)]
    examples_df = create_df(
        spark, EXAMPLES_SCHEMA, make_noisy_examples(1500, folds=(0, 1, 2, None))
    ).repartition(3)
    with classifiers._vectorize_training_data(examples_df, None) as train_data:
        expected = concurrently(
            spark,
            lambda run: train_data._fit(
                run[0], train_data.vectors.filter(f"fold != {run[1]}")
            ),
            runs,
        )
        fit_configs = [(*params.penalties, fold) for params, fold in runs]
        models = regression_search.fit_models(
            train_data.vectors,
            train_data.n_features,
            fit_configs,
            classifiers.REGRESSION_ITERATIONS,
        )
    for model, pipeline in zip(models, expected, strict=True):
        [mllib_model] = pipeline.stages
        weights = np.zeros((train_data.n_features, len(LABELS)))
        weights[model.features - 1] = model.weights
        assert weights.any() and weights == pytest.approx(
            mllib_model.coefficientMatrix.toArray().T, abs=1e-9
        )
        assert model.intercepts - model.intercepts.mean() == pytest.approx(
            list(mllib_model.interceptVector), abs=1e-9
        )


def test_tuning_on_large_vocabulary_collects_full_gradients_only_for_final_fit(
    spark, monkeypatch
):
    mllib_fits, collected_sizes = [], []
    original_fit = LogisticRegression._fit
    original_advance = OwlqnOptimizer.advance

    def spy_fit(estimator, vectors_df):
        mllib_fits.append(estimator)
        return original_fit(estimator, vectors_df)

    def spy_advance(optimizer, loss, gradient, proxies):
        collected_sizes.append(gradient.size + proxies.size)
        original_advance(optimizer, loss, gradient, proxies)

    monkeypatch.setattr(LogisticRegression, "_fit", spy_fit)
    monkeypatch.setattr(OwlqnOptimizer, "advance", spy_advance)
    _, model = classifiers.tune(wide_examples(spark), classifiers.REGRESSION_GRID[:1])
    assert len(mllib_fits) == 1 and max(collected_sizes) < 1000
    assert (
        classifiers.predict(model, wide_examples(spark))
        .filter("prediction != label")
        .isEmpty()
    )


def force_sharded_search(monkeypatch) -> None:
    monkeypatch.setattr(classifiers, "NARROW_VOCABULARY", 0)
    monkeypatch.setattr(
        LogisticRegression,
        "_fit",
        lambda *_: pytest.fail("whole gradients were collected"),
    )


def test_sharded_cross_validation_scores_match_unsharded(spark, odd_dir, monkeypatch):
    expected = plans.cross_validation_scores(spark, odd_dir).collect()
    force_sharded_search(monkeypatch)
    for trial, baseline in zip(
        plans.cross_validation_scores(spark, odd_dir).collect(), expected, strict=True
    ):
        assert (trial.model, trial.setting, trial.chosen) == (
            baseline.model,
            baseline.setting,
            baseline.chosen,
        )
        assert trial.fold_f1 == pytest.approx(baseline.fold_f1, abs=1e-12)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            make_noisy_examples(200, LABELS[1:], folds=(0, 2, None)) * 2,
            id="two labels and repeated rows",
        ),
        pytest.param(
            [("neutral", 0, ["1"]), ("positive", 2, ["2"]), ("positive", 2, [])],
            id="one label a fold",
        ),
    ],
)
def test_sharded_search_handles_missing_labels_and_empty_fold(spark, monkeypatch, rows):
    examples_df = create_df(spark, EXAMPLES_SCHEMA, rows)
    grid = classifiers.REGRESSION_GRID[2:3]
    [expected] = classifiers.cross_validate(examples_df, grid)
    force_sharded_search(monkeypatch)
    [trial] = classifiers.cross_validate(examples_df, grid)
    assert trial.fold_f1[1] is None and trial.fold_f1 == pytest.approx(
        expected.fold_f1, abs=1e-12
    )


def test_sharded_search_rejects_unknown_label(spark, monkeypatch):
    force_sharded_search(monkeypatch)
    examples_df = create_df(
        spark, EXAMPLES_SCHEMA, [("neutral", 0, ["1"]), ("Neutral", 1, ["1"])]
    )
    with pytest.raises(ValueError, match="one of the labels"):
        classifiers.cross_validate(examples_df, classifiers.REGRESSION_GRID)
