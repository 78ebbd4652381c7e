"""Logistic regression regularization path: fitting several values of C on the same data."""

import pytest

from dosetrail.ml import logistic
from dosetrail.ml.families import TreeLimits, logistic_regression
from tests.brute_force import solve_logistic_weights
from tests.test_logistic import make_training_df, make_ill_conditioned_data


@pytest.mark.parametrize(
    "rough_rows",
    [10_000, 250, 1],
    ids=["plain start", "rough start", "empty rough start"],
)
def test_regularization_path_reuses_blocks_and_converges_for_each_c(
    spark, monkeypatch, rough_rows
):
    (matrix, labels), passes, original_objective = (
        make_ill_conditioned_data(2500),
        [],
        logistic._objective,
    )
    monkeypatch.setattr(logistic, "ROUGH_ROWS", rough_rows, raising=False)
    monkeypatch.setattr(logistic, "ROWS_PER_BLOCK", 25)
    monkeypatch.setattr(
        logistic,
        "_objective",
        lambda blocks, *args: passes.append(blocks)
        or original_objective(blocks, *args),
    )
    c_values = [1.0, 10.0, 0.1]
    models = logistic_regression(
        make_training_df(spark, matrix, labels),
        2500,
        [{"c": c} for c in c_values],
        TreeLimits(),
    )

    assert len(set(map(id, passes))) == 1 + (rough_rows < 2500)
    assert sum(blocks is passes[-1] for blocks in passes) <= 18
    for c, model in zip(c_values, models, strict=True):
        assert [model.intercept, *model.coefficients] == pytest.approx(
            solve_logistic_weights(matrix, labels, c), abs=1e-7
        )
