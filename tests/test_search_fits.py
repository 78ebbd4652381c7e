"""Tests for the number of learner calls in a cross-validated search."""

from dataclasses import replace

from dosetrail.ml.families import get_family, logistic_regression
from dosetrail.ml.search import CrossValidation, SearchSettings, get_pending_fits
from tests.test_training import SCALING_PREPROCESSOR, make_synthetic_training_data


def test_pending_regularization_strengths_are_fitted_in_one_call_per_fold(spark):
    def spy_learner(training, size, candidates, limits):
        calls.append([candidate["c"] for candidate in candidates])
        return logistic_regression(training, size, candidates, limits)

    calls, settings = [], SearchSettings(folds=2)
    fits = get_pending_fits(
        replace(get_family("logistic_regression"), learner=spy_learner),
        settings,
        done={(2, 1)},
    )
    scores = CrossValidation(
        make_synthetic_training_data(spark, 102, 1), SCALING_PREPROCESSOR, settings
    ).run(fits)
    assert sorted(calls) == [[0.1, 1, 10], [0.1, 10]]
    assert sorted((score.candidate, score.fold) for score in scores) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
    ]
