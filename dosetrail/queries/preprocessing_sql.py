"""DuckDB SQL equivalents of the constant and mode imputation, scaling and encoding queries."""

from collections.abc import Sequence

from dosetrail.queries.features_sql import (
    HOLDOUT,
    TRAINING,
    derive_basic_features_sql,
    unpivot_categories_sql,
    cells,
)
from dosetrail.schema import (
    BASIC_FEATURES,
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    REPORTED_FLAGS,
)

_BASIC_TRAINING = derive_basic_features_sql("patient_days")
_BASIC_HOLDOUT = derive_basic_features_sql("holdout_days")
_BASIC_NUMERIC_FEATURES = [
    name for name, dtype in BASIC_FEATURES.items() if dtype != "string"
]
_BASIC_CATEGORICAL_FEATURES = [
    name for name, dtype in BASIC_FEATURES.items() if dtype == "string"
]


def _scale_features_sql(
    train_table: str,
    test_table: str,
    features: Sequence[str],
    center_expr: str,
    scale_expr: str,
) -> str:
    columns = ", ".join(
        f"max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = '{name}') AS {name}"
        for name in features
    )
    return f"""
        WITH learned AS (
            SELECT feature, {center_expr} AS center, {scale_expr} AS spread
            FROM {cells(train_table, features, "double")} GROUP BY feature),
        scaled AS (
            SELECT row_id, feature, (value - center) / if(spread = 0, 1, spread) AS z
            FROM {cells(test_table, features, "double")} LEFT JOIN learned USING (feature))
        SELECT row_id, {columns} FROM scaled GROUP BY row_id"""


def _mode_sql(name: str) -> str:
    by_frequency = f"GROUP BY {name} ORDER BY count(*) DESC, {name}"
    return f"(SELECT {name} FROM patient_days WHERE {name} IS NOT NULL {by_frequency} LIMIT 1)"


_FILLED_CATEGORIES = ", ".join(
    f"coalesce({name}, 'missing') AS {name}" for name in CATEGORICAL_FEATURES
)
CATEGORIES_FILLED = f"SELECT row_id, {_FILLED_CATEGORIES} FROM {TRAINING}"

_FILLED_FLAGS = ", ".join(
    f"coalesce({name}, {_mode_sql(name)}) AS {name}" for name in REPORTED_FLAGS
)
FLAGS_FILLED = f"SELECT row_id, {_FILLED_FLAGS} FROM holdout_days"

ROBUSTLY_SCALED = _scale_features_sql(
    TRAINING,
    HOLDOUT,
    NUMERIC_FEATURES,
    "median(value)",
    "quantile_cont(value, 0.75) - quantile_cont(value, 0.25)",
)

STANDARDIZED = _scale_features_sql(
    _BASIC_TRAINING,
    _BASIC_HOLDOUT,
    _BASIC_NUMERIC_FEATURES,
    "avg(value)",
    "stddev_pop(value)",
)

_DROP_BINARY_INDICATORS_CTE = f"""
WITH seen AS (SELECT DISTINCT feature, value FROM {unpivot_categories_sql(TRAINING)}),
kept AS (
    SELECT * FROM seen
    QUALIFY count(*) OVER (PARTITION BY feature) <> 2 OR value = max(value) OVER (PARTITION BY feature)),
indicators AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value)::int - 1 AS place FROM kept)"""

_ALL_INDICATORS_CTE = f"""
WITH seen AS (SELECT DISTINCT feature, value FROM {cells(_BASIC_TRAINING, _BASIC_CATEGORICAL_FEATURES, "varchar")}),
indicators AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value NULLS LAST)::int - 1 AS place FROM seen)"""


def _one_hot_indices_sql(unpivoted_test: str) -> str:
    return f"""
        SELECT row_id, cell.feature, (SELECT count(*) FROM indicators WHERE feature = cell.feature)::int AS width,
            place AS hot_index
        FROM {unpivoted_test} AS cell LEFT JOIN indicators AS known
            ON cell.feature = known.feature AND cell.value IS NOT DISTINCT FROM known.value"""


ONE_HOT_INDICES_DROP_BINARY = _DROP_BINARY_INDICATORS_CTE + _one_hot_indices_sql(
    unpivot_categories_sql(HOLDOUT)
)

ONE_HOT_INDICES = _ALL_INDICATORS_CTE + _one_hot_indices_sql(
    cells(_BASIC_HOLDOUT, _BASIC_CATEGORICAL_FEATURES, "varchar")
)

SLOT_CATALOG = f"""{_DROP_BINARY_INDICATORS_CTE},
slots AS (
    SELECT 'num__' || feature AS name, feature AS source_column, 'numeric' AS role, 0 AS place
    FROM {cells(TRAINING, NUMERIC_FEATURES, "double")} GROUP BY feature HAVING count(value) > 0
    UNION ALL SELECT 'cat__' || feature || '_' || value, feature, 'categorical', place FROM indicators
    UNION ALL SELECT 'binary__' || flag, flag, 'binary', 0 FROM unnest({list(BINARY_FEATURES)}) AS flags(flag))
SELECT row_number() OVER (
        ORDER BY list_position({list(NUMERIC_FEATURES + CATEGORICAL_FEATURES + BINARY_FEATURES)}, source_column), place
    )::int - 1 AS slot,
    name AS feature, source_column, role
FROM slots"""

BASIC_MATRIX_CELLS = f"""{_ALL_INDICATORS_CTE},
slots AS (
    SELECT *, row_number() OVER (ORDER BY list_position({_BASIC_CATEGORICAL_FEATURES}, feature), place) - 1 AS slot
    FROM indicators)
SELECT row_id, list_position({_BASIC_NUMERIC_FEATURES}, feature)::int - 1 AS slot, 'num__' || feature AS feature, value
FROM {cells(f"({STANDARDIZED})", _BASIC_NUMERIC_FEATURES, "double")}
UNION ALL
SELECT row_id, slot::int + {len(_BASIC_NUMERIC_FEATURES)}, 'cat__' || cell.feature || '_' || coalesce(cell.value, 'nan'), 1
FROM {cells(_BASIC_HOLDOUT, _BASIC_CATEGORICAL_FEATURES, "varchar")} AS cell
JOIN slots ON cell.feature = slots.feature AND cell.value IS NOT DISTINCT FROM slots.value"""
