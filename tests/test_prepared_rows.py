"""Tests that the training and held-out matrices are prepared without recomputation."""

from pyspark.sql.functions import udf

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.encoders import MatrixAssembler
from tests.test_training import SCALING_PREPROCESSOR, make_synthetic_training_data


def test_each_vector_is_assembled_once(spark, monkeypatch):
    assembled_count = spark.sparkContext.accumulator(0)
    original_transform = MatrixAssembler._transform

    def transform_and_count(assembler, df):
        count_udf = udf(
            lambda: assembled_count.add(1) or True, "boolean"
        ).asNondeterministic()
        return original_transform(assembler, df).filter(count_udf())

    monkeypatch.setattr(MatrixAssembler, "_transform", transform_and_count)
    prepared = PreparedRows.of(
        SCALING_PREPROCESSOR,
        make_synthetic_training_data(spark, 102, 1),
        make_synthetic_training_data(spark, 30, 2),
    )
    assert (
        prepared.training.count(),
        prepared.held_out.count(),
        assembled_count.value,
    ) == (100, 30, 130)
