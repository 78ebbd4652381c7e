"""Numeric bucketing and display labels for class codes."""

import math
from collections.abc import Mapping

from dosetrail.functions.sql import literal, map_lookup

# Inclusive upper bound of each band: systolic pressure in mmHg, and age in years.
PRESSURE_BANDS = {
    "normal": 120,
    "elevated": 130,
    "hypertension_stage_1": 140,
    "hypertension_stage_2": 180,
    "hypertensive_crisis": math.inf,
}
AGE_BANDS = {
    "child": 18,
    "young_adult": 22,
    "adult": 30,
    "middle_aged": 50,
    "senior": 65,
    "elderly": 80,
    "super_elderly": math.inf,
}

# Display labels for class codes. Existing callers expect stage labels, although the code represents a dose outcome.
STAGE_LABELS = {
    0: "Normal",
    1: "Elevated",
    2: "Hypertension Stage 1",
    3: "Hypertension Stage 2",
}
DOSE_LABELS = {0: "missed", 1: "taken"}
UNKNOWN_LABEL = "Unknown"


def assign_band(number: str, bands: Mapping[str, float], lower_bound: float = 0) -> str:
    """Return the first band whose upper bound is at least ``number``, or null unless ``number > lower_bound``."""
    cases = " ".join(
        f"WHEN {number} <= {literal(upper)} THEN {literal(name)}"
        for name, upper in bands.items()
    )
    return f"CASE WHEN {number} <= {literal(lower_bound)} THEN NULL {cases} END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def class_label(code: str, labels: Mapping[int, str] = STAGE_LABELS) -> str:
    """Return the display label for a class code, or 'Unknown' for null and unmapped codes."""
    return f"coalesce({map_lookup(code, labels)}, {literal(UNKNOWN_LABEL)})"
