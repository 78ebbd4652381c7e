"""Logistic regression converges to the exact optimum in few passes over the data."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from dosetrail.ml.families import TreeLimits, logistic_regression
from dosetrail.workspace import materialize
from tests.brute_force import solve_logistic_weights


def make_ill_conditioned_data(num_rows):
    """Generate data with mixed feature scales, a constant column and one-hot columns collinear with the intercept."""
    rng = np.random.default_rng(1)
    numeric = rng.normal(size=(num_rows, 3))
    category = rng.geometric(0.4, num_rows).clip(max=12) - 1
    labels = numeric.sum(axis=1) + category / 4 + rng.logistic(size=num_rows) > 0
    return np.hstack(
        [numeric * [300, 1, 0.05], np.full((num_rows, 1), 2), np.eye(12)[category]]
    ), labels.astype(float)


def make_training_df(spark, matrix, labels):
    """Build a training DataFrame with alternating dense and sparse feature vectors."""
    vectors = [
        (
            Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
            if i % 2
            else Vectors.dense(row)
        )
        for i, row in enumerate(matrix)
    ]
    return materialize(
        spark.createDataFrame(
            zip(labels.tolist(), vectors), ["label", "features"]
        ).coalesce(2)
    )


def fit_weights(train_df, num_rows, c):
    (model,) = logistic_regression(train_df, num_rows, [{"c": c}], TreeLimits())
    return [model.intercept, *model.coefficients.toArray()]


def test_converges_to_optimum_in_few_spark_jobs(spark):
    matrix, labels = make_ill_conditioned_data(2500)
    train_df = make_training_df(spark, matrix, labels)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "logistic fit")
    try:
        weights = fit_weights(train_df, 2500, 10.0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("logistic fit")) <= 30
    assert weights == pytest.approx(
        solve_logistic_weights(matrix, labels, 10.0), abs=1e-7
    )


def test_fits_wide_feature_matrix(spark):
    matrix = np.eye(600)[np.arange(40) % 4]
    labels = (np.arange(40) % 8 > 2).astype(float)
    expected = [*solve_logistic_weights(matrix[:, :4], labels, 1.0), *[0] * 596]
    assert fit_weights(
        make_training_df(spark, matrix, labels), 40, 1.0
    ) == pytest.approx(expected, abs=1e-4)


def test_single_class_data_yields_constant_model(spark):
    assert fit_weights(make_training_df(spark, np.eye(2), np.ones(2)), 2, 1.0) == [
        np.inf,
        0,
        0,
    ]
