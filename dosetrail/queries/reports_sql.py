"""DuckDB SQL equivalents of the adherence and feature profiling reports."""

from dosetrail.queries.features_sql import (
    HOLDOUT,
    STRATIFIED_FOLDS,
    TRAINING,
    cells,
    derive_features_sql,
    shift_time_sql,
)
from dosetrail.queries.scoring_sql import score_features_sql
from dosetrail.schema import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    REPORTED_FLAGS,
)

_NUMERIC_AND_BINARY_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES
_FACTORS = (*CATEGORICAL_FEATURES, *BINARY_FEATURES, *REPORTED_FLAGS, "stress_level")

CURRENT_ENTRIES = """(
    SELECT * FROM diary_entries WHERE patient_id IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, obs_date ORDER BY received_at DESC, entry_id DESC) = 1)"""

CURRENT_FEATURES = derive_features_sql(
    f"(SELECT * FROM {CURRENT_ENTRIES} JOIN patients USING (patient_id))"
)

ADHERENCE_BY_BAND = f"""
SELECT coalesce(bp_category, 'missing') AS bp_category, coalesce(age_group, 'missing') AS age_group,
    count(*) AS days, count(*) FILTER (taken IN (0, 1)) AS labelled_days,
    avg(taken) FILTER (taken IN (0, 1)) AS taken_share, avg(time_deviation) AS mean_deviation
FROM {TRAINING} GROUP BY ALL"""

ADHERENCE_BY_FACTOR = f"""
SELECT feature AS factor, coalesce(value, 'missing') AS level, count(*) AS days, avg(taken) AS taken_share,
    avg(bp_abnormal) AS abnormal_share
FROM {cells(TRAINING, _FACTORS, "varchar", "taken, bp_abnormal")} WHERE taken IN (0, 1) GROUP BY ALL"""

ADHERENCE_BY_MEDICATION = f"""
WITH usage AS (
    SELECT coalesce(medication_name, 'missing') AS name, dose_mg, count(*) AS days,
        count(DISTINCT patient_id) AS patients, avg(taken) AS taken_share,
        avg(bp_systolic) FILTER (taken = 1 AND bp_systolic > 0) AS systolic_taken,
        avg(bp_systolic) FILTER (taken = 0 AND bp_systolic > 0) AS systolic_missed
    FROM {TRAINING} WHERE taken IN (0, 1) GROUP BY ALL)
SELECT name AS medication_name, dose_mg,
    EXISTS (FROM medications AS m WHERE m.medication_name = name AND trunc(strength_mg) = dose_mg) AS listed,
    * EXCLUDE (name, dose_mg)
FROM usage"""

PATIENT_ADHERENCE = f"""
SELECT patient_id, count(row_id) AS days, count(*) FILTER (taken = 1) AS taken_days,
    count(*) FILTER (taken = 0) AS missed_days, count(*) FILTER (bp_abnormal = 1) AS abnormal_days,
    taken_days / nullif(taken_days + missed_days, 0) AS taken_share, avg(time_deviation) AS mean_deviation,
    max(obs_date) FILTER (taken = 0) AS last_missed
FROM patients LEFT JOIN (FROM {TRAINING} UNION ALL FROM {HOLDOUT}) USING (patient_id) GROUP BY patient_id"""

USUAL_DOSE_TIMES = f"""
WITH delays AS (
    SELECT patient_id, count(*) AS doses,
        list_sort(list(((time_deviation + 2160) % 1440 - 720)::int))[(doses + 1) // 2] AS usual_delay
    FROM {TRAINING} WHERE taken = 1 AND time_deviation IS NOT NULL GROUP BY patient_id)
SELECT delays.*, {shift_time_sql("scheduled_time", "usual_delay")} AS usual_time
FROM delays JOIN patients USING (patient_id)"""

HIGHEST_RISKS = f"""
SELECT obs_date, row_number() OVER (PARTITION BY obs_date ORDER BY round(margin, 10), patient_id)::int AS rank,
    patient_id, entry_id, 1 / (1 + exp(margin)) AS risk
FROM {score_features_sql(CURRENT_FEATURES, "obs_date, patient_id, entry_id")} QUALIFY rank <= 10"""

FEATURE_PROFILE = f"""
WITH sides AS (SELECT 'train' AS side, * FROM {TRAINING} UNION ALL SELECT 'test', * FROM {HOLDOUT})
SELECT side, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(DISTINCT round(value, 6)) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value
FROM {cells("sides", _NUMERIC_AND_BINARY_FEATURES, "double", "side")} GROUP BY ALL
UNION ALL
SELECT side, feature, count(*), count(*) - count(value), count(DISTINCT value), NULL, NULL, NULL
FROM {cells("sides", CATEGORICAL_FEATURES, "varchar", "side")} GROUP BY side, feature"""

CLASS_SEPARATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST)
        + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM {cells(TRAINING, _NUMERIC_AND_BINARY_FEATURES, "double", "taken")} WHERE taken IN (0, 1)),
sums AS (
    SELECT feature, avg((value IS NULL)::int) FILTER (taken = 1) AS missing_when_taken,
        avg((value IS NULL)::int) FILTER (taken = 0) AS missing_when_missed,
        count(value) FILTER (taken = 1) AS ones, count(value) FILTER (taken = 0) AS zeros,
        sum(mid_rank) FILTER (taken = 1 AND value IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY feature)
SELECT feature, missing_when_taken, missing_when_missed,
    (rank_sum - ones * (ones + 1) / 2) / nullif(ones * zeros, 0) AS auc
FROM sums"""

FOLD_STATISTICS = f"""
WITH others AS (
    SELECT row_id, unnest([1, 2, 3, 4]) AS step, fold AS own_fold FROM ({STRATIFIED_FOLDS}))
SELECT (own_fold + step) % 5 AS fold, feature, count(value) AS n, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, avg(value) AS mean,
    stddev_pop(value) AS deviation
FROM others JOIN {cells(TRAINING, NUMERIC_FEATURES, "double")} USING (row_id) GROUP BY ALL"""
