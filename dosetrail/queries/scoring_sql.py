"""DuckDB SQL equivalents of the request validation and linear model scoring queries."""

from dosetrail.queries.features_sql import (
    DERIVED_FEATURE_EXPRS,
    HOLDOUT,
    MISSING_MARKER_LIST,
    TRAINING,
    unpivot_categories_sql,
    cells,
)
from dosetrail.schema import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)


def score_features_sql(feature_table: str, key_cols: str) -> str:
    """Build a subquery that computes the stored model's margin and prediction for each feature row."""
    return f"""(
        WITH inputs AS MATERIALIZED (SELECT * FROM {feature_table}),
        parts AS (
            SELECT {key_cols}, weight * (value - center) / if(spread = 0, 1, spread) AS part
            FROM {cells("inputs", NUMERIC_FEATURES + BINARY_FEATURES, "double", key_cols)}
            JOIN model_terms USING (feature)
            UNION ALL
            SELECT {key_cols}, weight FROM {unpivot_categories_sql("inputs", key_cols)} AS cell
            JOIN model_terms AS term ON cell.feature = term.feature AND cell.value = term.category
            UNION ALL
            SELECT {key_cols}, (SELECT sum(weight) FROM model_terms WHERE feature = 'intercept' AND isfinite(weight))
            FROM inputs)
        SELECT {key_cols}, coalesce(sum(part) FILTER (isfinite(part)), 0) AS margin, (margin > 0)::int AS prediction
        FROM parts GROUP BY {key_cols})"""


def decode_label_sql(class_col: str) -> str:
    return f"""CASE {class_col} WHEN 0 THEN 'Normal' WHEN 1 THEN 'Elevated' WHEN 2 THEN 'Hypertension Stage 1'
        WHEN 3 THEN 'Hypertension Stage 2' ELSE 'Unknown' END"""


def _feature_names_sql(dtype: str) -> str:
    return ", ".join(f"'{name}'" for name in FEATURES if FEATURES[name] == dtype)


_FIELD_COLUMNS = ", ".join(
    f"max({'category' if dtype == 'string' else 'number'}) FILTER (field = '{name}') AS {name}"
    for name, dtype in FEATURES.items()
)

VALIDATED_REQUESTS_CTE = f"""
WITH requests AS (
    SELECT DISTINCT request_id, caller, sent_at,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM score_requests),
sent AS (
    SELECT *, json_type(object, field) AS kind, json_extract_string(object, field) AS text
    FROM (SELECT *, unnest({list(FEATURES)}) AS field FROM requests)),
fields AS (
    SELECT *,
        CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::double
             WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
             THEN try_cast(text AS double) END AS number,
        if(text IN ({MISSING_MARKER_LIST}), NULL, text) AS category,
        coalesce(CASE WHEN field IN ({_feature_names_sql("string")}) THEN kind = 'VARCHAR'
                      WHEN field IN ({_feature_names_sql("int")}) THEN isfinite(number) AND number = floor(number)
                      ELSE isfinite(number) END, false) AS passes
    FROM sent),
checked AS (
    SELECT request_id, caller, sent_at, bool_and(passes) AS valid,
        if(count(object) = 0, 'body', coalesce(string_agg(field, ',' ORDER BY field) FILTER (NOT passes), ''))
            AS bad_fields,
        {_FIELD_COLUMNS}
    FROM fields GROUP BY request_id, caller, sent_at),
accepted AS (SELECT * FROM checked WHERE valid)"""

METRIC_EXPRS = """
    coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION_COUNT_EXPRS = """
    count(*) AS n,
    count(*) FILTER (taken = 1 AND predicted = 1) AS tp, count(*) FILTER (taken = 0 AND predicted = 1) AS fp,
    count(*) FILTER (taken = 1 AND predicted <> 1) AS fn, count(*) FILTER (taken = 0 AND predicted = 0) AS tn"""

HOLDOUT_SCORES = f"SELECT * FROM {score_features_sql(HOLDOUT, 'row_id')}"

STORED_MODEL_METRICS = f"""
SELECT n AS n_test, (SELECT count(*) FROM holdout_days) - n AS n_unlabelled, tp, fp, fn, tn, {METRIC_EXPRS}
FROM (SELECT {CONFUSION_COUNT_EXPRS} FROM (
    SELECT taken, prediction AS predicted FROM ({HOLDOUT_SCORES}) JOIN holdout_days USING (row_id)
    WHERE taken IN (0, 1)))"""

REQUEST_VALIDATION_RESULTS = (
    f"{VALIDATED_REQUESTS_CTE} SELECT request_id, valid, bad_fields FROM checked"
)

REQUEST_OUTCOMES = f"""{VALIDATED_REQUESTS_CTE}
SELECT request_id, valid, bad_fields, margin, prediction, if(valid, {decode_label_sql("prediction")}, NULL) AS label
FROM checked LEFT JOIN {score_features_sql("accepted", "request_id")} USING (request_id)"""

DISPLAY_LABELS = f"SELECT DISTINCT prediction_id, predicted, {decode_label_sql('predicted')} AS label FROM prediction_log"

REJECTIONS = f"""{VALIDATED_REQUESTS_CTE},
failures AS (
    SELECT DISTINCT request_id, caller, if(object IS NULL, 'body', field) AS field,
        CASE WHEN object IS NULL THEN 'malformed' WHEN kind IS NULL THEN 'absent'
             WHEN kind = 'NULL' THEN 'null' ELSE 'wrong_type' END AS reason
    FROM fields WHERE NOT passes),
totals AS (SELECT caller AS sender, count(*) AS total FROM requests GROUP BY caller)
SELECT caller, field, reason, count(*) AS requests, count(*) / any_value(total) AS share
FROM failures JOIN totals ON caller IS NOT DISTINCT FROM sender GROUP BY caller, field, reason"""

_AUDITED_FEATURES = (
    "time_deviation",
    "time_before_bed",
    *BINARY_FEATURES,
    "bp_pulse_pressure",
    "bp_mean_arterial",
    "bp_category",
    "age_group",
)
_MISMATCH_EXPRS = ", ".join(
    (
        f"coalesce(accepted.{name}, 'missing') <> coalesce(derived.{name}, 'missing')"
        if name in CATEGORICAL_FEATURES
        else f"abs(accepted.{name} - derived.{name}) > 0.01"
    )
    for name in _AUDITED_FEATURES
)

DERIVATION_AUDIT = f"""{VALIDATED_REQUESTS_CTE},
derived AS (SELECT request_id, {DERIVED_FEATURE_EXPRS} FROM accepted),
compared AS (
    SELECT caller, unnest({list(_AUDITED_FEATURES)}) AS feature, unnest([{_MISMATCH_EXPRS}]) AS disagrees
    FROM accepted JOIN derived USING (request_id))
SELECT caller, feature, count(*) AS checked, count(*) FILTER (disagrees) AS mismatches
FROM compared GROUP BY caller, feature"""

FEATURE_SHIFT = f"""{VALIDATED_REQUESTS_CTE},
learned AS (
    SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_deviation,
        min(value) AS low, max(value) AS high
    FROM {cells(TRAINING, NUMERIC_FEATURES, "double")} GROUP BY feature)
SELECT feature, train_mean, train_deviation, count(value) AS requests, avg(value) AS request_mean,
    (request_mean - train_mean) / if(train_deviation = 0, 1, train_deviation) AS shift,
    count(*) FILTER (value < low OR value > high) AS outside
FROM learned LEFT JOIN {cells("accepted", NUMERIC_FEATURES, "double", "request_id")} USING (feature)
GROUP BY feature, train_mean, train_deviation"""

UNSEEN_CATEGORIES = f"""{VALIDATED_REQUESTS_CTE},
counts AS (
    SELECT source, feature, value, count(*) AS n, n / sum(n) OVER (PARTITION BY source, feature) AS share
    FROM (SELECT 'test' AS source, * FROM {unpivot_categories_sql(HOLDOUT)}
          UNION ALL SELECT 'requests', * FROM {unpivot_categories_sql("accepted", "request_id")})
    GROUP BY source, feature, value)
SELECT source, feature, value AS category, n, share
FROM counts ANTI JOIN {unpivot_categories_sql(TRAINING)} USING (feature, value)"""
