"""L2-regularized logistic regression using Newton's method.

Spark ML's solver needs hundreds of passes to converge on unscaled features. With the exact Hessian, about ten are
enough. In each pass, tasks sum the loss and its derivatives per partition, and only the global totals are collected.
"""

import math
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from dosetrail.session import ARROW_BATCH_SETTINGS, defaulting_to
from dosetrail.workspace import materialize

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Converge to near machine precision. With a looser tolerance, predictions would depend on the order in which
# tasks finish.
CONVERGENCE_TOLERANCE = 1e-12

# The Hessian grows quadratically with the number of features.
MAX_NEWTON_FEATURES = 512
MAX_NEWTON_PASSES = 100

ROWS_PER_BLOCK = 2_000
ROWS_PER_TASK = 100_000

# Approximate warm-start sample size, used for inputs at least ten times as large. Only affects the starting point.
ROUGH_ROWS = 50_000

BLOCK_SCHEMA = "labels binary, stored binary, values binary"

Batches = Iterator[pa.RecordBatch]
Derivatives = tuple[float, np.ndarray, np.ndarray]


def fit_logistic(
    training: DataFrame, size: int, c_values: Sequence[float]
) -> list[LogisticRegressionModel]:
    """Fit one model per c, minimizing ``0.5 * ||w||^2 + c * sum(log loss)``. The intercept is not penalized.

    Rows are packed once, and each c is warm-started from the solution for the next smaller one. Falls back to Spark
    ML's solver when there are more than ``MAX_NEWTON_FEATURES`` features, there is only one class, or extreme values
    keep Newton's method from converging.
    """
    num_features = len(training.first().features)
    models = {}
    if num_features <= MAX_NEWTON_FEATURES and not any(
        training.filter(f"label = {label}").isEmpty() for label in (0, 1)
    ):
        vectors_df = training.select(
            "label", unwrap_udt("features").alias("vector")
        ).select("label", "vector.*")
        packed_df = vectors_df.coalesce(math.ceil(size / ROWS_PER_TASK)).mapInArrow(
            partial(_pack_vectors, slots=num_features), BLOCK_SCHEMA
        )
        blocks_df, weights = materialize(packed_df), None
        if size >= 10 * ROUGH_ROWS:
            sample_df = materialize(
                blocks_df.sample(ROUGH_ROWS / size, seed=0)
            ).coalesce(1)
            weights = _minimize(
                partial(_objective, sample_df, min(c_values)),
                np.zeros(num_features + 1),
            )
        for c in sorted(c_values):
            objective = partial(_objective, blocks_df, c)
            if weights is not None:
                weights = _minimize(objective, weights)
            if weights is None:
                weights = _minimize(objective, np.zeros(num_features + 1))
            if weights is not None:
                models[c] = _to_spark_model(weights)
    fallback_solver = partial(
        LogisticRegression,
        standardization=False,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=5000,
    )
    return [
        models.get(c) or fallback_solver(regParam=1 / (c * size)).fit(training)
        for c in c_values
    ]


def _minimize(
    objective: Callable[[np.ndarray], Derivatives], weights: np.ndarray
) -> np.ndarray | None:
    """Run Newton's method, halving any step that increases the loss. Return None if it fails to converge."""
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(MAX_NEWTON_PASSES):
        loss, gradient, hessian = objective(weights + step)
        if not (np.isfinite(hessian).all() and hessian.diagonal().all()):
            return None
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        scales = np.sqrt(hessian.diagonal())
        try:
            step = (
                -np.linalg.solve(hessian / scales / scales[:, None], gradient / scales)
                / scales
            )
        except np.linalg.LinAlgError:
            return None
        if abs(gradient @ step) <= CONVERGENCE_TOLERANCE * loss:
            return weights + step
    return None


def _objective(blocks: DataFrame, c: float, weights: np.ndarray) -> Derivatives:
    """Compute the objective, gradient and Hessian in a single pass. The last weight is the intercept."""
    partial_sums_df = blocks.mapInArrow(
        partial(_sum_loss_and_derivatives, weights=weights), "place long, amount double"
    )
    with defaulting_to(blocks.sparkSession, ARROW_BATCH_SETTINGS):
        totals = (
            partial_sums_df.groupBy("place")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
            .sort_by("place")
        )
    (loss,), gradient, upper_triangle = np.split(
        c * totals["amount"].to_numpy(), [1, 1 + len(weights)]
    )
    hessian = np.empty((len(weights), len(weights)))
    upper_indices = np.triu_indices(len(weights))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    penalty_mask = np.append(np.ones(len(weights) - 1), 0)
    return (
        loss + penalty_mask @ weights**2 / 2,
        gradient + penalty_mask * weights,
        hessian + np.diag(penalty_mask),
    )


def _pack_vectors(batches: Batches, slots: int) -> Batches:
    """Pack dense or sparse vectors, with an intercept column, into a nonzero bitmask and the nonzero values."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BLOCK):
            rows = batch.slice(offset, ROWS_PER_BLOCK)
            active_mask = np.zeros((len(rows), slots + 1), bool)
            matrix = np.zeros((len(rows), slots + 1))
            active_mask[
                rows["indices"].is_null().to_numpy(zero_copy_only=False), :slots
            ] = True
            row_indices = np.arange(len(rows)).repeat(
                rows["indices"].value_lengths().fill_null(0).to_numpy()
            )
            active_mask[row_indices, rows["indices"].flatten().to_numpy()] = True
            matrix[active_mask], matrix[:, slots] = (
                rows["values"].flatten().to_numpy(),
                1,
            )
            nonzero_mask = matrix != 0
            arrays = (
                rows["label"].to_numpy().astype(np.uint8),
                np.packbits(nonzero_mask),
                matrix[nonzero_mask],
            )
            yield pa.record_batch(
                [[values.tobytes()] for values in arrays],
                ["labels", "stored", "values"],
            )


def _unpacked(batches: Batches, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dtypes = (np.uint8, np.uint8, np.float64)
    for batch in batches:
        for row in zip(*batch.columns):
            labels, bitmask, values = (
                np.frombuffer(cell.as_buffer(), dtype)
                for cell, dtype in zip(row, dtypes)
            )
            matrix = np.zeros(len(labels) * width)
            matrix[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = values
            yield labels, matrix.reshape(-1, width)


def _sum_loss_and_derivatives(batches: Batches, weights: np.ndarray) -> Batches:
    """Yield one partition's log loss, gradient and upper triangle of the Hessian, in that order."""
    loss = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    for labels, matrix in _unpacked(batches, len(weights)):
        signs = 1 - 2.0 * labels
        signed_logits = signs * (matrix @ weights)
        losses = np.logaddexp(0, signed_logits)
        loss += losses.sum()
        gradient += (signs * np.exp(signed_logits - losses)) @ matrix
        matrix *= np.exp(signed_logits / 2 - losses)[:, None]
        hessian += matrix.T @ matrix
    partial_sums = np.concatenate(
        [[loss], gradient, hessian[np.triu_indices(len(weights))]]
    )
    yield pa.record_batch(
        {"place": np.arange(len(partial_sums)), "amount": partial_sums}
    )


def _to_spark_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Wrap the weights in a native Spark ML model for standard scoring and persistence."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    uid = f"logistic_{uuid.uuid4().hex[:12]}"
    java_model = LogisticRegressionModel._new_java_obj(
        java_class, uid, Vectors.dense(weights[:-1]), float(weights[-1])
    )
    return LogisticRegressionModel(java_model)
