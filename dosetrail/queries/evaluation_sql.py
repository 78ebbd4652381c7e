"""DuckDB SQL equivalents of the queries that evaluate logged predictions."""

from dosetrail.queries.features_sql import HOLDOUT
from dosetrail.queries.scoring_sql import CONFUSION_COUNT_EXPRS, METRIC_EXPRS

PAIRS_CTE = f"""
WITH pairs AS (
    SELECT log.*, taken, coalesce(age_group, 'missing') AS ages, coalesce(bp_category, 'missing') AS pressures
    FROM (SELECT DISTINCT * FROM prediction_log) AS log JOIN {HOLDOUT} USING (row_id)
    WHERE predicted IS NOT NULL AND taken IN (0, 1)),
classes AS (SELECT model_name, taken AS code FROM pairs UNION SELECT model_name, predicted FROM pairs)"""

LEADERBOARD = f"{PAIRS_CTE} SELECT *, {METRIC_EXPRS} FROM (SELECT model_name, {CONFUSION_COUNT_EXPRS} FROM pairs GROUP BY model_name)"

BEST_MODEL = f"""
SELECT model_name, n, f1
FROM ({LEADERBOARD}) JOIN (SELECT model_name, min(scored_at) AS debut FROM prediction_log GROUP BY model_name)
    USING (model_name)
WHERE f1 > 0 ORDER BY f1 DESC, debut, model_name LIMIT 1"""

CLASS_REPORT = f"""{PAIRS_CTE},
per_class AS (
    SELECT model_name, code, count(*) FILTER (taken = code) AS support,
        count(*) FILTER (taken = code AND predicted = code) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = code), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes JOIN pairs USING (model_name) GROUP BY model_name, code)
SELECT model_name, code::varchar AS class, p AS precision, r AS recall, f AS f1, support FROM per_class
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::bigint
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((taken = predicted)::int), count(*) FROM pairs GROUP BY model_name"""

CONFUSION_MATRIX = f"""{PAIRS_CTE}
SELECT model_name, a.code AS actual, b.code AS predicted,
    (SELECT count(*) FROM pairs AS p
     WHERE p.model_name = a.model_name AND p.taken = a.code AND p.predicted = b.code) AS n
FROM classes AS a JOIN classes AS b USING (model_name)"""

COHORT_METRICS = f"""{PAIRS_CTE}
SELECT model_name, coalesce(ages, 'all') AS age_group, coalesce(pressures, 'all') AS bp_category, n, {METRIC_EXPRS},
    2 * positives / (positives + n) AS baseline_f1
FROM (SELECT model_name, ages, pressures, sum(taken) AS positives, {CONFUSION_COUNT_EXPRS}
      FROM pairs GROUP BY model_name, CUBE (ages, pressures))"""

PAIRWISE_COMPARISON = f"""{PAIRS_CTE},
final AS (
    SELECT model_name, row_id, predicted, predicted = taken AS correct FROM pairs
    QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY scored_at DESC, prediction_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared,
    count(*) FILTER (a.predicted = b.predicted) AS same_code,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM final AS a JOIN final AS b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""
