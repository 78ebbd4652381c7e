"""Expected final results of the incremental jobs, written as full-table batch queries in DuckDB SQL."""

from dosetrail.queries.evaluation_sql import PAIRS_CTE
from dosetrail.queries.features_sql import FEATURE_LIST, derive_features_sql
from dosetrail.queries.reports_sql import CURRENT_ENTRIES, CURRENT_FEATURES
from dosetrail.queries.scoring_sql import (
    VALIDATED_REQUESTS_CTE,
    CONFUSION_COUNT_EXPRS,
    METRIC_EXPRS,
    score_features_sql,
)

CURRENT_FEATURE_TABLE = f"SELECT patient_id, obs_date, entry_id, {FEATURE_LIST}, taken FROM {CURRENT_FEATURES}"

DIARY_SCORES = f"""
WITH entries AS (SELECT DISTINCT * FROM diary_entries),
registered AS (SELECT * FROM entries JOIN patients USING (patient_id))
SELECT entry_id, patient_id, obs_date, margin, prediction
FROM entries LEFT JOIN {score_features_sql(derive_features_sql("registered"), "entry_id")} USING (entry_id)"""

DAILY_MODEL_METRICS = f"""{PAIRS_CTE}
SELECT *, {METRIC_EXPRS} FROM (SELECT model_name, scored_at::date AS scored_date, {CONFUSION_COUNT_EXPRS} FROM pairs GROUP BY ALL)"""

DAILY_ADHERENCE = f"""
WITH entries AS (SELECT * FROM {CURRENT_ENTRIES} LEFT JOIN patients USING (patient_id))
SELECT obs_date, coalesce(bp_category, 'missing') AS bp_category, count(*) AS patient_count,
    count(*) FILTER (taken = 1) AS taken_count, count(*) FILTER (taken = 0) AS missed_count,
    count(*) FILTER (bp_abnormal = 1) AS abnormal_count
FROM {derive_features_sql("entries")} GROUP BY ALL"""

REQUEST_HEALTH = f"""{VALIDATED_REQUESTS_CTE}
SELECT sent_at::date AS sent_date, caller, count(*) AS requests, count(*) FILTER (NOT valid) AS rejected,
    count(*) FILTER (prediction = 1) AS predicted_taken, count(*) FILTER (prediction = 0) AS predicted_missed
FROM checked LEFT JOIN {score_features_sql("accepted", "request_id")} USING (request_id) GROUP BY ALL"""
