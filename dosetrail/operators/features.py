"""Current and legacy feature sets. Both are plain projections: a row's features depend only on that row."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from dosetrail.functions.clock import clock_to_minutes, is_late_night
from dosetrail.functions.labels import AGE_BANDS, PRESSURE_BANDS, assign_band, flag
from dosetrail.functions.sql import quoted, with_expressions
from dosetrail.functions.values import finite, is_labelled, unless_marker
from dosetrail.schema import (
    BINARY_FEATURES,
    METADATA_COLUMNS,
    CATEGORICAL_FEATURES,
    TIME_COLUMNS,
    PRESSURE_COLUMNS,
    TARGET,
)

# SQL expressions for the timing, blood pressure and age features. Time differences do not wrap at midnight.
TIMING_EXPRS = {
    "time_deviation": "time_taken_min - scheduled_time_min",
    "time_before_bed": "bed_time_min - scheduled_time_min",
    "is_morning_med": flag("scheduled_time_min < 12 * 60"),
    "is_evening_med": flag("scheduled_time_min >= 18 * 60"),
}
PRESSURE_EXPRS = {
    "bp_pulse_pressure": "try_subtract(bp_systolic, bp_diastolic)",
    "bp_mean_arterial": "bp_diastolic + (double(bp_systolic) - bp_diastolic) / 3",
    "bp_category": assign_band("bp_systolic", PRESSURE_BANDS),
    "bp_abnormal": flag("bp_systolic > 140 OR bp_diastolic > 90"),
}
AGE_EXPRS = {
    "age_group": assign_band("age", AGE_BANDS),
    "is_elderly": flag("age >= 65"),
}


@dataclass(frozen=True)
class FeatureRoles:
    """Feature column names, grouped by how they are preprocessed."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, columns: Iterable[str], target: str = TARGET, exclude: Iterable[str] = ()
    ) -> "FeatureRoles":
        """Assign each column a role. IDs, dates and the target are excluded; unknown columns default to numeric."""
        excluded_cols = {target, *METADATA_COLUMNS, *exclude}
        names = [name for name in columns if name not in excluded_cols]
        return cls(
            numeric=tuple(
                name
                for name in names
                if name not in CATEGORICAL_FEATURES + BINARY_FEATURES
            ),
            categorical=tuple(name for name in CATEGORICAL_FEATURES if name in names),
            binary=tuple(name for name in BINARY_FEATURES if name in names),
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in design matrix order."""
        return self.numeric + self.categorical + self.binary

    def by_name(self) -> dict[str, str]:
        """Map each feature name to its role: 'numeric', 'categorical' or 'binary'."""
        return {name: role for role, names in asdict(self).items() for name in names}


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The input lacks required columns: {', '.join(missing_cols)}")


def filter_labelled(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Keep only rows with a known label."""
    return df.filter(is_labelled(quoted(target)))


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value markers, NaN and infinities with null. Downstream steps treat only null as missing."""
    cleaners = {"string": unless_marker, "double": finite, "float": finite}
    exprs = {
        name: cleaners[dtype](quoted(name))
        for name, dtype in df.dtypes
        if dtype in cleaners
    }
    return with_expressions(df, exprs)


def add_time_in_minutes(df: DataFrame) -> DataFrame:
    """Add the scheduled, actual and bed times as minutes since midnight."""
    require_columns(df, TIME_COLUMNS)
    return with_expressions(
        df, {f"{time_col}_min": clock_to_minutes(time_col) for time_col in TIME_COLUMNS}
    )


def add_dose_timing(df: DataFrame) -> DataFrame:
    """Add the three times in minutes, the dose delay, the time before bed and the morning and evening flags."""
    return with_expressions(add_time_in_minutes(df), TIMING_EXPRS)


def add_pressure_features(df: DataFrame) -> DataFrame:
    """Add systolic, diastolic, pulse and mean arterial pressure, the pressure category and the abnormal flag."""
    systolic_col, diastolic_col = PRESSURE_COLUMNS
    readings_df = with_expressions(
        df, {"bp_systolic": systolic_col, "bp_diastolic": diastolic_col}
    )
    return with_expressions(readings_df, PRESSURE_EXPRS)


def add_age_features(df: DataFrame) -> DataFrame:
    """Add the age group and the elderly flag."""
    return with_expressions(df, AGE_EXPRS)


def add_late_night_check(df: DataFrame) -> DataFrame:
    """Add ``late_by_clock``, derived from the bed time, and ``agrees``: whether it matches the self-reported flag."""
    is_late = is_late_night("bed_time_min")
    minutes_df = with_expressions(df, {"bed_time_min": clock_to_minutes("bed_time")})
    return with_expressions(
        minutes_df,
        {"late_by_clock": flag(is_late), "agrees": f"late_night = int({is_late})"},
    )


def drop_raw_columns(df: DataFrame) -> DataFrame:
    """Drop the raw time and blood pressure columns.

    If there is no systolic column, the diastolic column is kept as a plain numeric feature.
    """
    pressure_cols = PRESSURE_COLUMNS if PRESSURE_COLUMNS[0] in df.columns else ()
    return df.drop(*TIME_COLUMNS, *pressure_cols)


def derive_features(
    df: DataFrame, training: bool = False, target: str = TARGET
) -> DataFrame:
    """Derive the current feature set: 36 features from 27 raw columns. Other columns pass through.

    The time columns are required, as is the target when ``training`` is set. Blood pressure features are derived
    only if both pressure columns are present, and age features only if ``age`` is present.
    """
    require_columns(df, (*TIME_COLUMNS, target) if training else TIME_COLUMNS)
    features_df = add_dose_timing(normalize_missing_values(df))
    if set(PRESSURE_COLUMNS) <= set(df.columns):
        features_df = add_pressure_features(features_df)
    if "age" in df.columns:
        features_df = add_age_features(features_df)
    return drop_raw_columns(features_df)


def fill_dose_time_from_schedule(
    df: DataFrame, taken_condition: str | None = None
) -> DataFrame:
    """Impute missing dose times with the scheduled time on rows matching ``taken_condition``.

    The default condition matches rows where the target is 1, or all rows if there is no target column.
    """
    taken_condition = taken_condition or (
        f"{TARGET} = 1" if TARGET in df.columns else "true"
    )
    fill_expr = (
        f"coalesce(time_taken_min, IF({taken_condition}, scheduled_time_min, NULL))"
    )
    return with_expressions(df, {"time_taken_min": fill_expr})


def fill_dose_time_with_zero(df: DataFrame) -> DataFrame:
    """Fill the remaining null dose times with 0. This identifies missed doses, so it leaks the target."""
    return df.fillna(0.0, ["time_taken_min"])


def derive_basic_features(
    df: DataFrame, training: bool = False, taken_condition: str | None = None
) -> DataFrame:
    """Derive the legacy feature set: 24 features, excluding blood pressure, with all missing dose times imputed."""
    required_cols = TIME_COLUMNS + PRESSURE_COLUMNS
    require_columns(df, (*required_cols, TARGET) if training else required_cols)
    minutes_df = add_time_in_minutes(normalize_missing_values(df))
    return drop_raw_columns(
        fill_dose_time_with_zero(
            fill_dose_time_from_schedule(minutes_df, taken_condition)
        )
    )
