"""Monitoring for model serving traffic: rejected requests, derived field mismatches and feature drift."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dosetrail.functions.sql import literal, quoted
from dosetrail.operators.features import AGE_EXPRS, PRESSURE_EXPRS, TIMING_EXPRS
from dosetrail.operators.profiling import create_feature_names_df, melt
from dosetrail.operators.requests import WHOLE_BODY, parse_json
from dosetrail.schema import CATEGORICAL_FEATURES, MISSING_CATEGORY, NUMERIC_FEATURES
from dosetrail.workspace import materialize

# Callers may round derived values, so only absolute differences above this tolerance count as mismatches.
AUDIT_TOLERANCE = 0.01


def summarize_rejections(validated_df: DataFrame) -> DataFrame:
    """Return the count and share of each caller's distinct requests that fail validation, by field and reason."""
    payload_expr = f"IF(valid, NULL, {parse_json('body', 'map<string, string>')})"
    last_entry_expr = (
        "try_element_at(filter(map_entries(sent), entry -> entry.key = field), -1)"
    )
    reason_expr = f"""CASE WHEN field = '{WHOLE_BODY}' THEN 'malformed'
                      WHEN {last_entry_expr} IS NULL THEN 'absent'
                      WHEN {last_entry_expr}.value IS NULL THEN 'null'
                      ELSE 'wrong_type' END"""
    bad_fields_expr = "array_remove(split(bad_fields, ','), '')"
    failures_expr = f"transform({bad_fields_expr}, field -> struct(field AS field, {reason_expr} AS reason))"
    requests_df = (
        validated_df.selectExpr("*", f"{payload_expr} AS sent")
        .selectExpr("request_id", "caller", f"{failures_expr} AS failures")
        .distinct()
    )

    # Append one null entry per request so that the same aggregation also produces the per-caller totals.
    counts_df = (
        requests_df.selectExpr("caller", "inline(array_append(failures, NULL))")
        .groupBy("caller", "field", "reason")
        .agg(expr("count(*) AS requests"))
    )
    total_expr = "sum(IF(field IS NULL, requests, 0L)) OVER (PARTITION BY caller)"
    return counts_df.selectExpr("*", f"requests / {total_expr} AS share").filter(
        "field IS NOT NULL"
    )


def audit_derived_fields(accepted_df: DataFrame) -> DataFrame:
    """Count requests whose derived values do not match the training feature logic, by caller and feature."""
    feature_exprs = TIMING_EXPRS | PRESSURE_EXPRS | AGE_EXPRS

    def build_mismatch_expr(name: str) -> str:
        if name in CATEGORICAL_FEATURES:
            return f"nullif({name}, {literal(MISSING_CATEGORY)}) IS DISTINCT FROM {feature_exprs[name]}"
        return f"abs({name} - ({feature_exprs[name]})) > {literal(AUDIT_TOLERANCE)}"

    counts_df = accepted_df.groupBy("caller").agg(
        expr("count(*) AS checked"),
        *[
            expr(f"count_if({build_mismatch_expr(name)}) AS {name}")
            for name in feature_exprs
        ],
    )
    return counts_df.unpivot(
        ["caller", "checked"], list(feature_exprs), "feature", "mismatches"
    ).select("caller", "feature", "checked", "mismatches")


def compute_feature_drift(
    training_df: DataFrame,
    accepted_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute each feature's mean shift in training standard deviations and count values outside the training range."""
    training_stats_df = (
        melt(training_df, features, "double")
        .groupBy("feature")
        .agg(
            expr("avg(value) AS train_mean"),
            expr("stddev_pop(value) AS train_deviation"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    feature_names_df = create_feature_names_df(training_df.sparkSession, features)
    request_values_df = melt(accepted_df, features, "double").unionByName(
        feature_names_df, allowMissingColumns=True
    )
    comparison_df = (
        request_values_df.join(broadcast(training_stats_df), "feature", "left")
        .groupBy("feature", "train_mean", "train_deviation")
        .agg(
            expr("count(value) AS requests"),
            expr("avg(value) AS request_mean"),
            expr("count_if(value NOT BETWEEN low AND high) AS outside"),
        )
    )
    shift_expr = (
        "(request_mean - train_mean) / IF(train_deviation = 0, 1, train_deviation)"
    )
    return comparison_df.selectExpr(
        "* EXCEPT (outside)", f"{shift_expr} AS shift", "outside"
    )


def find_unseen_categories(
    training_df: DataFrame,
    sources: Mapping[str, DataFrame],
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return the categories absent from the training data, with their count and share of rows per source."""
    combined_df = reduce(
        DataFrame.unionByName,
        [
            df.selectExpr(f"{literal(name)} AS source", *map(quoted, features))
            for name, df in sources.items()
        ],
    )
    known_categories_df = (
        melt(training_df, features, "string").fillna(MISSING_CATEGORY).distinct()
    )
    counts_df = materialize(
        melt(combined_df, features, "string", ["source"])
        .fillna(MISSING_CATEGORY)
        .groupBy("source", "feature", "value")
        .agg(expr("count(*) AS n"))
    )
    source_totals_df = counts_df.groupBy("source").agg(
        expr(f"sum(n) div {len(features)} AS size")
    )
    return (
        counts_df.join(broadcast(source_totals_df), "source")
        .join(known_categories_df, ["feature", "value"], "left_anti")
        .selectExpr("source", "feature", "value AS category", "n", "n / size AS share")
    )
