"""SQL expressions for times of day, as ``HH:MM`` strings or minutes since midnight."""

from dosetrail.functions.sql import literal

MINUTES_PER_DAY = 24 * 60

# Bedtimes from 23:00 (inclusive) to 04:00 (exclusive) count as a late night.
LATE_NIGHT_START = 23 * 60
LATE_NIGHT_END = 4 * 60

# Hour and minute have one or two digits each. Unlike $, \z rejects a trailing newline.
_CLOCK_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def clock_to_minutes(time_expr: str) -> str:
    """Parse a time to minutes since midnight as a double, or null unless the entire string is a valid time of day."""
    hours = f"try_cast(substring_index({time_expr}, ':', 1) AS int)"
    minutes = f"try_cast(substring_index({time_expr}, ':', -1) AS int)"
    return f"IF({time_expr} RLIKE {literal(_CLOCK_PATTERN)}, {hours} * 60D + {minutes}, NULL)"


def shift_clock(time_expr: str, offset: str) -> str:
    """Add a signed minute offset, wrapping at midnight. Return zero-padded ``HH:MM``, or null for invalid input."""
    minutes = (
        f"pmod(bigint({clock_to_minutes(time_expr)}) + {offset}, {MINUTES_PER_DAY})"
    )
    return f"concat(lpad(string({minutes} div 60), 2, '0'), ':', lpad(string({minutes} % 60), 2, '0'))"


def wrap_minute_offset(minutes: str) -> str:
    """Normalize a time-of-day difference to the shortest signed offset, from -720 to 719 minutes."""
    half_day = MINUTES_PER_DAY // 2
    return f"(pmod(int({minutes}) + {half_day}, {MINUTES_PER_DAY}) - {half_day})"


def is_late_night(bed_minutes: str) -> str:
    """Check whether a bedtime is in the late-night range. Return null if the bedtime is null."""
    return f"({bed_minutes} >= {LATE_NIGHT_START} OR {bed_minutes} < {LATE_NIGHT_END})"
