"""Feature profiling before model fitting: missing values, ranges, spread and class separation.

All statistics are derived from counts per feature and value, which Spark partially aggregates before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from dosetrail.functions.sql import literal, sql_literals, quoted
from dosetrail.operators.features import FeatureRoles, filter_labelled
from dosetrail.operators.ranking import (
    RankedValues,
    magnitude_bucket,
    add_running_total,
)
from dosetrail.schema import TARGET
from dosetrail.workspace import materialize, create_inline_table

QUARTILES = (0.25, 0.5, 0.75)

# Numbers are treated as equal if they match after rounding to this many decimal places.
DECIMALS = 6


def melt(
    df: DataFrame, features: Sequence[str], dtype: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` to long format: the ``id_cols``, ``feature``, and ``value`` cast to ``dtype``."""
    if not features:
        return df.selectExpr(
            *id_cols, "string(NULL) AS feature", f"CAST(NULL AS {dtype}) AS value"
        ).filter("false")
    value_cols = [quoted(name) for name in features]
    typed_df = df.selectExpr(
        *id_cols, *[f"CAST({name} AS {dtype}) AS {name}" for name in value_cols]
    )
    return typed_df.unpivot(list(id_cols), value_cols, "feature", "value")


def create_feature_names_df(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create one row per ``feature`` to left join against, so features without values still appear in reports."""
    return create_inline_table(spark, [(name,) for name in features], "feature string")


def profile_features(splits: Mapping[str, DataFrame], roles: FeatureRoles) -> DataFrame:
    """Compute the null count, exact distinct count, range and mean of every feature in each named split."""
    combined_df = reduce(
        DataFrame.unionByName,
        [
            df.selectExpr(f"{literal(split)} AS side", *map(quoted, roles.names))
            for split, df in splits.items()
        ],
    )
    count_dfs = [
        melt(combined_df, features, dtype, ["side"])
        .groupBy("side", "feature", expr(f"value AS {column}"))
        .count()
        for features, dtype, column in [
            (roles.numeric + roles.binary, "double", "number"),
            (roles.categorical, "string", "text"),
        ]
    ]
    defaults_df = create_inline_table(
        combined_df.sparkSession,
        [(split, name, None, None, 0) for split in splits for name in roles.names],
        "side string, feature string, number double, text string, count bigint",
    )
    counts_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        count_dfs,
        defaults_df,
    )
    return counts_df.groupBy("side", "feature").agg(
        expr("sum(count) AS n_rows"),
        expr("sum(IF(number IS NULL AND text IS NULL, count, 0L)) AS n_missing"),
        expr(
            f"count(DISTINCT coalesce(text, string(round(number, {DECIMALS})))) AS n_distinct"
        ),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
        expr(
            "sum(number * count) / sum(IF(number IS NULL, NULL, count)) AS mean_value"
        ),
    )


def compute_class_separation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null rate per class and its exact ROC AUC.

    AUC is the fraction of (taken, missed) pairs in which the taken row has the larger value, with ties counting as
    half. It is computed from a cumulative count of missed rows over the distinct values, without generating pairs.
    """
    sum_exprs = [expr("sum(ones) AS ones"), expr("sum(zeros) AS zeros")]
    counts_df = materialize(
        melt(filter_labelled(df), features, "double", [TARGET])
        .groupBy("feature", "value")
        .agg(
            expr(f"count_if({TARGET} = 1) AS ones"),
            expr(f"count_if({TARGET} = 0) AS zeros"),
        )
        .groupBy("feature", expr(f"round(value, {DECIMALS}) AS value"))
        .agg(*sum_exprs)
    )
    null_rates_df = counts_df.groupBy("feature").agg(
        expr(
            "try_divide(sum(IF(value IS NULL, ones, 0L)), sum(ones)) AS missing_when_taken"
        ),
        expr(
            "try_divide(sum(IF(value IS NULL, zeros, 0L)), sum(zeros)) AS missing_when_missed"
        ),
    )
    non_null_df = counts_df.filter("value IS NOT NULL")
    auc_df = (
        add_running_total(
            non_null_df,
            "zeros_so_far",
            "value",
            magnitude_bucket("value"),
            "zeros",
            ["feature"],
        )
        .groupBy("feature")
        .agg(
            expr(
                "try_divide(sum(ones * (zeros_so_far - zeros / 2)), 1D * sum(ones) * sum(zeros)) AS auc"
            )
        )
    )
    return (
        create_feature_names_df(df.sparkSession, features)
        .join(null_rates_df, "feature", "left")
        .join(auc_df, "feature", "left")
    )


def compute_out_of_fold_statistics(
    df: DataFrame, features: Sequence[str], num_folds: int
) -> DataFrame:
    """Compute robust and standard scaler statistics for each ``fold`` and feature from the other folds' rows.

    The input is scanned once. Only the value counts are replicated to the folds that train on them.
    """
    spark = df.sparkSession
    counts_df = materialize(
        melt(df, features, "double", ["fold"])
        .dropna()
        .groupBy("fold", "feature", "value")
        .count()
    )
    out_of_fold_df = counts_df.selectExpr(
        f"explode(array_remove(array({sql_literals(range(num_folds))}), fold)) AS held_out",
        "feature",
        "value",
        "count",
    ).selectExpr(
        "concat(string(held_out), ':', feature) AS group", "value", "count AS weight"
    )

    quartiles = RankedValues(out_of_fold_df).quantiles(QUARTILES)
    groups = {
        f"{fold}:{name}": (fold, name) for fold in range(num_folds) for name in features
    }
    quartiles_df = create_inline_table(
        spark,
        [
            (group, *key_parts, *quartiles.get(group, [None] * 3))
            for group, key_parts in groups.items()
        ],
        "group string, fold int, feature string, q1 double, median double, q3 double",
    )
    # Moments about the median avoid precision loss when the mean is large, and are exactly 0 for a constant feature.
    moments_df = (
        out_of_fold_df.join(broadcast(quartiles_df), "group")
        .groupBy("group")
        .agg(
            expr("sum(weight) AS n"),
            expr("sum(weight * (value - median)) / sum(weight) AS offset"),
            expr("sum(weight * pow(value - median, 2)) / sum(weight) AS square"),
        )
    )
    return quartiles_df.join(moments_df, "group", "left").selectExpr(
        "fold",
        "feature",
        "coalesce(n, 0L) AS n",
        "median",
        "q3 - q1 AS iqr",
        "median + offset AS mean",
        "sqrt(square - offset * offset) AS deviation",
    )
