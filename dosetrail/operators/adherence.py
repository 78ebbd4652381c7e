"""Medication adherence and dose timing reports, computed from derived features and the target column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.clock import wrap_minute_offset, shift_clock
from dosetrail.functions.sql import quoted
from dosetrail.functions.values import is_labelled, fill_missing_category
from dosetrail.operators.features import filter_labelled
from dosetrail.operators.joins import get_top_n_per_group
from dosetrail.schema import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    MISSING_CATEGORY,
    REPORTED_FLAGS,
)

FACTORS = (*CATEGORICAL_FEATURES, *BINARY_FEATURES, *REPORTED_FLAGS, "stress_level")

# A rank error of 1 in 10,000 for quantiles, and a standard error below 1% for distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 14


def by_band(features_df: DataFrame) -> DataFrame:
    """Compute the adherence rate and mean dose delay by blood pressure category and age group."""
    group_cols = ["bp_category", "age_group"]
    labelled_count = f"count_if({is_labelled('taken')})"
    return (
        features_df.fillna(MISSING_CATEGORY, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS days"),
            F.expr(f"{labelled_count} AS labelled_days"),
            F.expr(f"try_divide(count_if(taken = 1), {labelled_count}) AS taken_share"),
            F.expr("avg(time_deviation) AS mean_deviation"),
        )
    )


def by_factor(features_df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Compute adherence and abnormal reading rates for each level of each factor in a single pass."""
    level_exprs = [
        f"{fill_missing_category(f'string({quoted(name)})')} AS {quoted(name)}"
        for name in factors
    ]
    return (
        filter_labelled(features_df)
        .selectExpr("taken", "bp_abnormal AS abnormal", *level_exprs)
        .unpivot(["taken", "abnormal"], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("avg(taken) AS taken_share"),
            F.expr("avg(abnormal) AS abnormal_share"),
        )
    )


def summarize_adherence_by_medication(
    features_df: DataFrame, medications_df: DataFrame
) -> DataFrame:
    """Summarize adherence and mean systolic pressure by drug and dose, flagging products in the medication list."""
    product_keys = ["medication_name", "dose_mg"]
    usage_df = (
        filter_labelled(features_df)
        .fillna(MISSING_CATEGORY, ["medication_name"])
        .groupBy(*product_keys)
        .agg(
            F.expr("count(*) AS days"),
            F.expr("count(DISTINCT patient_id) AS patients"),
            F.expr("avg(taken) AS taken_share"),
            F.expr(
                "avg(IF(taken = 1 AND bp_systolic > 0, bp_systolic, NULL)) AS systolic_taken"
            ),
            F.expr(
                "avg(IF(taken = 0 AND bp_systolic > 0, bp_systolic, NULL)) AS systolic_missed"
            ),
        )
    )
    products_df = medications_df.selectExpr(
        "medication_name", "try_cast(strength_mg AS int) AS dose_mg", "true AS listed"
    ).distinct()
    return products_df.join(usage_df, product_keys, "right").fillna(False, ["listed"])


def summarize_adherence_by_patient(
    features_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Return one summary row per registered patient. Aggregating before the join avoids key skew."""
    count_exprs = {
        "days": "count(*)",
        "taken_days": "count_if(taken = 1)",
        "missed_days": "count_if(taken = 0)",
        "abnormal_days": "count_if(bp_abnormal = 1)",
    }
    summary_df = features_df.groupBy("patient_id").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()],
        F.expr(f"avg(IF({is_labelled('taken')}, taken, NULL)) AS taken_share"),
        F.expr("avg(time_deviation) AS mean_deviation"),
        F.expr("max(IF(taken = 0, obs_date, NULL)) AS last_missed"),
    )
    return (
        patients_df.select("patient_id")
        .join(summary_df, "patient_id", "left")
        .fillna(0, list(count_exprs))
    )


def _filter_timed_doses(features_df: DataFrame) -> DataFrame:
    return features_df.filter("taken = 1 AND time_deviation IS NOT NULL")


def compute_median_dose_times(
    features_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Compute each registered patient's exact median delay and the corresponding time of day.

    For an even count, the lower middle value is used. The median is computed from a histogram with at most one
    row per patient and minute of the day.
    """
    histogram_df = (
        _filter_timed_doses(features_df)
        .groupBy(
            "patient_id",
            F.expr(f"{wrap_minute_offset('time_deviation')} AS usual_delay"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    medians_df = histogram_df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY patient_id ORDER BY usual_delay) AS reached",
        "sum(n) OVER (PARTITION BY patient_id) AS doses",
    ).filter("2 * (reached - n) < doses AND 2 * reached >= doses")
    return medians_df.join(patients_df, "patient_id").selectExpr(
        "patient_id",
        "doses",
        "usual_delay",
        f"{shift_clock('scheduled_time', 'usual_delay')} AS usual_time",
    )


def estimate_delay_quantiles(features_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 dose delays and the distinct patient count per drug using mergeable sketches."""
    estimates_df = (
        _filter_timed_doses(features_df)
        .fillna(MISSING_CATEGORY, ["medication_name"])
        .groupBy("medication_name")
        .agg(
            F.expr("count(*) AS doses"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(patient_id, {DISTINCT_SKETCH_BITS})) AS patients"
            ),
            F.expr(
                f"percentile_approx(time_deviation, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS delays"
            ),
        )
    )
    return estimates_df.selectExpr(
        "* EXCEPT (delays)", "delays[0] AS p50", "delays[1] AS p90", "delays[2] AS p99"
    )


def get_highest_risk_patients(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` patients with the lowest ``margin`` per day, with their missed-dose probability."""
    margins_df = scored_df.select("obs_date", "patient_id", "entry_id", "margin")
    return get_top_n_per_group(
        margins_df, ["obs_date"], "margin, patient_id", top_n, "rank"
    ).selectExpr(
        "obs_date", "rank", "patient_id", "entry_id", "1 / (1 + exp(margin)) AS risk"
    )
