"""Tests for imputers, scalers, encoders and design matrices."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from dosetrail.ml.encoders import CategoryEncoder, CategoryEncoderModel
from dosetrail.ml.imputers import ModeImputer
from dosetrail.ml.preprocessing import (
    AdvancedPreprocessor,
    BasicPreprocessor,
    build_slot_catalog,
)
from dosetrail.ml.scalers import RobustScaler, StandardScaler
from dosetrail.operators.features import FeatureRoles
from dosetrail.workspace import create_inline_table
from tests.brute_force import filled
from tests.helpers import column, collect_sorted_tuples


def make_single_feature_df(spark, values, data_type="double"):
    return create_inline_table(spark, enumerate(values), f"row_id long, x {data_type}")


def fit_and_transform(spark, estimator, train_values, test_values, data_type="double"):
    return column(
        estimator.fit(make_single_feature_df(spark, train_values, data_type)).transform(
            make_single_feature_df(spark, test_values, data_type)
        ),
        "x",
    )


def collect_feature_vectors(df):
    return [vector.toArray().tolist() for vector in column(df, "features")]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    assert fit_and_transform(
        spark, ModeImputer(["x"]), [1, 0, 1, 0, None, None, None], [None, 7], "int"
    ) == [0, 7]
    assert fit_and_transform(spark, ModeImputer(["x"]), [None], [None, 1], "int") == [
        None,
        1,
    ]


def test_robust_scaler(spark):
    scaler = RobustScaler(["x"])
    assert fit_and_transform(
        spark, scaler, [1, 2, 3, 4, 10, 20, None], [20, 3.5 + 1e-12, None]
    ) == [2.64, 0, None]
    assert fit_and_transform(spark, scaler, [0, 0, 0, 0, 0, 1], [1]) == [1]
    assert fit_and_transform(spark, scaler, [None], [1]) == [None]
    assert fit_and_transform(
        spark, RobustScaler(["x"], exact=False), [1, 2, 3, 4, 5], [7]
    ) == [2]


def test_standard_scaler(spark):
    scaler = StandardScaler(["x"])
    assert fit_and_transform(spark, scaler, [1, 3, None], [1, 3, None]) == [-1, 1, None]
    assert fit_and_transform(spark, scaler, [0.1] * 77, [0.1, 2.1]) == [
        0,
        pytest.approx(2),
    ]
    assert fit_and_transform(spark, scaler, [], [1]) == [None]


@pytest.mark.parametrize("inline_limit", [1000, 0], ids=["inline", "joined"])
def test_category_encoder_assigns_indices(spark, inline_limit):
    def encode(train_values, test_values, drop_if_binary):
        return fit_and_transform(
            spark,
            CategoryEncoder(["x"], drop_if_binary, inline_limit),
            train_values,
            test_values,
            "string",
        )

    sorted_categories = ["", " a", "B", "a", "it's ${x}", "é", "Ｚ", "💊", None]
    assert encode(sorted_categories[::-1] * 2, [*sorted_categories, "b"], False) == [
        *range(len(sorted_categories)),
        None,
    ]
    assert encode(["Shared", "Solo"], ["Shared", "Solo", "Other", None], True) == [
        None,
        0,
        None,
        None,
    ]
    assert encode(["Solo"], ["Solo"], True) == [0]


def test_large_vocabulary_encoder_round_trips_through_save_and_load(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "id AS row_id", "IF(id < 1000, 'hot', format_string('n%05d', id)) AS x"
    )
    CategoryEncoder(["x"]).fit(df).save(str(tmp_path / "encoder"))
    encoder = CategoryEncoderModel.load(str(tmp_path / "encoder"))
    assert encoder.widths == {"x": 2001}
    assert column(encoder.transform(df), "x") == [0] * 1000 + list(range(1, 2001))


def test_advanced_preprocessor_round_trips_through_save_and_load(spark, tmp_path):
    schema = "row_id long, a int, empty double, b double, home string, flag int"
    rows = [
        (1, 0, None, 10, "Solo", 1),
        (2, 2, None, None, None, 1),
        (3, 4, None, 30, None, 0),
    ]
    train_df = create_inline_table(spark, rows, schema)
    test_df = create_inline_table(
        spark, [(1, 6, 5, None, "N/A ", None), (2, None, None, 40, None, 0)], schema
    )
    preprocessor = AdvancedPreprocessor(
        FeatureRoles(("a", "empty", "b"), ("home",), ("flag",))
    )
    preprocessor.fit(train_df).save(str(tmp_path / "state"))
    model = PipelineModel.load(str(tmp_path / "state"))

    assert collect_feature_vectors(model.transform(test_df)) == [
        [2, 0, 0, 1],
        [0, 2, 1, 0],
    ]
    assert column(build_slot_catalog(spark, model), "feature") == [
        "num__a",
        "num__b",
        "cat__home_missing",
        "binary__flag",
    ]
    assert collect_sorted_tuples(
        preprocessor.catalog(train_df)
    ) == collect_sorted_tuples(build_slot_catalog(spark, model))


@pytest.mark.parametrize(
    ("roles", "expected"),
    [
        (FeatureRoles(numeric=("a",)), [[-1], [1]]),
        (FeatureRoles(categorical=("home",)), [[0], [1]]),
    ],
    ids=["numbers", "categories"],
)
def test_roles_without_features_are_skipped(spark, roles, expected):
    df = create_inline_table(
        spark, [(1, 0, "Shared"), (2, 2, "Solo")], "row_id long, a int, home string"
    )
    assert (
        collect_feature_vectors(AdvancedPreprocessor(roles).fit_transform(df)[1])
        == expected
    )


def test_basic_preprocessor_preserves_missing_values_unless_zero_fill_is_set(spark):
    df = create_inline_table(
        spark,
        [(1, 1, "Solo"), (2, 3, None), (3, None, "Solo")],
        "row_id long, a int, home string",
    )
    roles = FeatureRoles(("a",), ("home",))
    model, features_df = BasicPreprocessor(roles, zero_fill=True).fit_transform(df)
    assert collect_feature_vectors(features_df) == [[-1, 1, 0], [1, 0, 1], [0, 1, 0]]
    assert column(build_slot_catalog(spark, model), "feature") == [
        "num__a",
        "cat__home_Solo",
        "cat__home_nan",
    ]
    assert math.isnan(
        collect_feature_vectors(BasicPreprocessor(roles).fit_transform(df)[1])[2][0]
    )
