"""Tests for the models on held-out records and on registers with minimal training data."""

import math
import statistics
from bisect import bisect
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.rows import INF, NAN, make_register_df, tree
from treeline.models.height import impute_heights
from treeline.models.remarkable import score_remarkable
from treeline.models.stage import predict_stages
from treeline.session import run_concurrently
from treeline.sources.datasets import load_register

DEVELOPMENT_STAGES = ("Jeune", "Jeune adulte", "Adulte", "Mature")
EDGE_CASE_FIELDS = [
    *(
        {name: v}
        for name in ("hauteurenm", "circonferenceencm")
        for v in (None, 0.0, NAN, INF)
    ),
    *(
        {name: v}
        for name in ("espece", "stadedeveloppement", "remarquable")
        for v in (None, "")
    ),
]


@pytest.fixture(scope="module")
def grown(spark):
    """Return a synthetic register with sizes, stages and flags derived from age and species."""
    rng = Random(11)
    records = [tree(espece="only among the test records")]
    for _ in range(3000):
        species = rng.randrange(12)
        age = rng.lognormvariate(3.3, 0.6)
        fields = {
            "espece": f"species {species}",
            "circonferenceencm": age * (2 + species / 4) * rng.uniform(0.9, 1.1),
            "hauteurenm": age**0.6 * (1 + species % 3 / 2) * rng.uniform(0.9, 1.1),
            "stadedeveloppement": DEVELOPMENT_STAGES[bisect([15, 27, 50], age)],
            "remarquable": "OUI" if age * rng.uniform(0.5, 1.5) > 75 else "NON",
        }
        records.append(tree(**{**fields, **rng.choice(EDGE_CASE_FIELDS + [{}] * 120)}))
    return make_register_df(spark, records)


@pytest.fixture(scope="module", params=["grown", "sample"])
def register(request, spark, grown, sample_dir):
    return grown if request.param == "grown" else load_register(spark, sample_dir)


@pytest.fixture(scope="module")
def fitted(spark, register):
    models = (impute_heights, predict_stages, score_remarkable)
    return dict(
        zip(
            models, run_concurrently(spark, *(partial(fit, register) for fit in models))
        )
    )


def filter_by_role(rows, role):
    return [row for row in rows if row.role == role]


def test_height_model_outperforms_median_baseline(register, fitted):
    predictions, metrics = fitted[impute_heights]
    rows = predictions.collect()
    assert len(rows) == sum(
        0 < (row.circonferenceencm or 0) <= 2000 for row in register.collect()
    )
    assert all(0 < row.predicted_height < math.inf for row in rows)
    assert all((row.role == "impute") == (row.known_height is None) for row in rows)
    median = statistics.median(
        row.known_height for row in filter_by_role(rows, "train")
    )
    test_rows = filter_by_role(rows, "test")
    assert all(row.record_id % 5 == 0 for row in test_rows)
    mae = statistics.mean(
        abs(row.predicted_height - row.known_height) for row in test_rows
    )
    assert mae < 0.6 * statistics.mean(
        abs(median - row.known_height) for row in test_rows
    )
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


def test_stage_model_outperforms_majority_class_baseline(register, fitted):
    predictions, metrics = fitted[predict_stages]
    rows = predictions.collect()
    train_labels = [row.known_stage for row in filter_by_role(rows, "train")]
    assert len(rows) == register.count()
    assert {row.predicted_stage for row in rows} <= set(train_labels)
    test_rows = filter_by_role(rows, "test")
    majority_class = statistics.mode(train_labels)
    accuracy = statistics.mean(
        row.predicted_stage == row.known_stage for row in test_rows
    )
    assert accuracy > 0.2 + statistics.mean(
        row.known_stage == majority_class for row in test_rows
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)


def test_remarkable_model_exceeds_auc_threshold(register, fitted):
    predictions, metrics = fitted[score_remarkable]
    rows = predictions.collect()
    assert len(rows) == register.count()
    assert all(0 <= row.score <= 1 for row in rows)
    neg_scores, pos_scores = (
        [r.score for r in filter_by_role(rows, "test") if r.label == label]
        for label in (0, 1)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc > 0.8
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    ("fit", "answer", "other"),
    [
        (impute_heights, "hauteurenm", 99.0),
        (predict_stages, "stadedeveloppement", "Mort"),
        (score_remarkable, "remarquable", "OUI"),
    ],
)
def test_held_out_labels_do_not_leak_into_model(spark, grown, fit, answer, other):
    def collect_predictions(register):
        return [row[-1] for row in sorted(fit(register).predictions.collect())]

    altered_label = F.when(F.col("record_id") % 5 == 0, other).otherwise(F.col(answer))
    registers = (grown, grown.withColumn(answer, altered_label))
    before, after = run_concurrently(
        spark, *(partial(collect_predictions, df) for df in registers)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("size", [1, 2, 4])
def test_models_handle_zero_variance_register(spark, size):
    register = make_register_df(spark, [tree()] * size)
    assert [5 < row[-1] < 20 for row in impute_heights(register)[0].collect()] == [
        True
    ] * size
    assert [row.score for row in score_remarkable(register)[0].collect()] == [
        0.5
    ] * size
    stages = [row.predicted_stage for row in predict_stages(register)[0].collect()]
    assert stages == ["Adulte" if size > 1 else None] * size


def test_stage_model_learns_all_classes_at_high_cardinality(spark):
    def make_tree_for_stage(n):
        sizes = {
            "hauteurenm": 2.0 ** (n % 5 + 1),
            "circonferenceencm": 20 * 2.5 ** (n // 5),
        }
        return tree(stadedeveloppement=f"stage {n}", **sizes)

    result = predict_stages(
        make_register_df(
            spark, [make_tree_for_stage(n) for n in range(25) for _ in range(10)]
        )
    )
    assert result.predictions.select("predicted_stage").distinct().count() == 25
