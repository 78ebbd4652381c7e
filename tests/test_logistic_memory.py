"""Per-task memory usage of logistic regression does not grow with partition size."""

import math

import pytest
from pyspark.ml.functions import array_to_vector

from dosetrail.ml import logistic
from tests.batch_watch import LARGE_BATCH_BYTES, track_batch_bytes


def test_logistic_fit_reads_blocks_in_bounded_batches(spark, monkeypatch):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "double(id % 3 > 0) AS label", "array_repeat(0.01D, 50) AS numbers"
    )
    bytes_read, bytes_in_large_batches = track_batch_bytes(spark, monkeypatch, logistic)
    (model,) = logistic.fit_logistic(
        df.withColumn("features", array_to_vector("numbers")), 60_000, [1.0]
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [math.log(2)] + [0] * 50, abs=1e-7
    )
    assert (
        bytes_read.value > 2 * LARGE_BATCH_BYTES and bytes_in_large_batches.value == 0
    )
