"""DuckDB SQL equivalents of the CSV ingestion and export queries."""

from collections.abc import Iterable

from dosetrail.queries.features_sql import (
    MISSING_MARKER_LIST,
    derive_basic_features_sql,
    normalize_missing_sql,
    derive_features_sql,
)
from dosetrail.queries.scoring_sql import decode_label_sql, score_features_sql
from dosetrail.schema import (
    AGE_FEATURES,
    BINARY_FEATURES,
    PASSTHROUGH_FEATURES,
    CATEGORICAL_FEATURES,
    TIME_COLUMNS,
    PRESSURE_COLUMNS,
    PRESSURE_FEATURES,
    RAW_COLUMNS,
    TIMING_FEATURES,
)

_DECIMAL_PATTERN = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"


def _has_columns_sql(names: Iterable[str]) -> str:
    return f"list_has_all(header, {list(names)})"


def _cast_column_sql(name: str, dtype: str) -> str:
    raw_value = f"fields[list_position(header, '{name}')]"
    if dtype == "string":
        return (
            f"if({raw_value} IN ({MISSING_MARKER_LIST}), NULL, {raw_value}) AS {name}"
        )
    number = f"try_cast({raw_value} AS double)"
    is_valid = (
        f"isfinite({number})" if dtype == "double" else f"{number} = floor({number})"
    )
    return f"if(regexp_full_match({raw_value}, {_DECIMAL_PATTERN}) AND {is_valid}, try_cast({number} AS {dtype}), NULL) AS {name}"


RECORDS_CTE = f"""
WITH files AS (
    SELECT file_id,
        list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\\r?\\n'), lambda l: l <> '') AS lines
    FROM upload_files),
split AS (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::int AS record_no,
        regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM files),
unquoted AS (
    SELECT file_id, record_no,
        list_transform(raw, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM split),
headers AS (SELECT file_id, fields AS header FROM unquoted WHERE record_no = 0),
kept AS (SELECT * FROM unquoted JOIN headers USING (file_id) WHERE record_no > 0 AND len(fields) <= len(header)),
records AS (
    SELECT file_id, record_no, header, {", ".join(_cast_column_sql(*column) for column in RAW_COLUMNS.items())} FROM kept)"""

UPLOADED_RECORDS = f"{RECORDS_CTE} SELECT * EXCLUDE (header) FROM records"

INFERRED_TYPES = f"""{RECORDS_CTE},
names AS (SELECT file_id, generate_subscripts(header, 1)::int AS position, unnest(header) AS column_name FROM headers),
texts AS (
    SELECT names.*, record_no, if(fields[position] IN ({MISSING_MARKER_LIST}), NULL, fields[position]) AS text
    FROM names LEFT JOIN kept USING (file_id))
SELECT file_id, position, column_name,
    CASE WHEN count(text) = 0 THEN 'double'
         WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+ *'))
             AND count(try_cast(text AS bigint)) = count(text) THEN 'bigint'
         WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN})) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(text) AS n_present, count(record_no) - count(text) AS n_missing
FROM texts GROUP BY file_id, position, column_name"""

HEADER_FEATURES = f"""{RECORDS_CTE},
lists AS (
    SELECT file_id, header, header || {list(TIMING_FEATURES)}
        || if({_has_columns_sql(PRESSURE_COLUMNS)}, {list(PRESSURE_FEATURES)}, [])
        || if({_has_columns_sql(["age"])}, {list(AGE_FEATURES)}, []) AS names
    FROM headers WHERE {_has_columns_sql(TIME_COLUMNS)}),
listed AS (SELECT file_id, header, unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM lists)
SELECT file_id, feature, row_number() OVER (PARTITION BY file_id ORDER BY min(place))::int AS position,
    CASE WHEN feature IN {CATEGORICAL_FEATURES} THEN 'categorical'
         WHEN feature IN {BINARY_FEATURES} THEN 'binary' ELSE 'numeric' END AS role
FROM listed
WHERE feature NOT IN {("taken", *TIME_COLUMNS)}
    AND NOT (feature IN {PRESSURE_COLUMNS} AND {_has_columns_sql(["blood_pressure_systolic"])})
GROUP BY file_id, feature"""

_OPTIONAL_FEATURES = ", ".join(
    f"if({_has_columns_sql(required_cols)}, {name}, NULL) AS {name}"
    for required_cols, feature_names in [
        (PRESSURE_COLUMNS, PRESSURE_FEATURES),
        (["age"], AGE_FEATURES),
    ]
    for name in feature_names
)

UPLOADED_FEATURES = f"""{RECORDS_CTE}
SELECT file_id, record_no, {", ".join(PASSTHROUGH_FEATURES | TIMING_FEATURES)}, {_OPTIONAL_FEATURES}, taken
FROM {derive_features_sql("records")} WHERE {_has_columns_sql([*TIME_COLUMNS, "taken"])}"""

UPLOADED_BASIC_FEATURES = f"""{RECORDS_CTE},
usable AS (SELECT * FROM records WHERE {_has_columns_sql(TIME_COLUMNS + PRESSURE_COLUMNS)})
SELECT * FROM {derive_basic_features_sql("usable", "file_id, record_no", "taken = 1 OR NOT " + _has_columns_sql(["taken"]))}"""

UPLOAD_SCORES = f"""{RECORDS_CTE},
usable AS (SELECT * FROM records WHERE {_has_columns_sql(name for name in RAW_COLUMNS if name != "taken")})
SELECT *, {decode_label_sql("prediction")} AS label FROM {score_features_sql(derive_features_sql("usable"), "file_id, record_no")}"""

EXPORTED_HISTORY = f"SELECT row_id, {', '.join(RAW_COLUMNS)} FROM {normalize_missing_sql('patient_days')}"
