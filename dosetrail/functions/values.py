"""SQL expressions for handling missing values and parsing numeric strings."""

from dosetrail.functions.sql import literal, sql_literals
from dosetrail.schema import MISSING_CATEGORY, MISSING_MARKERS

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def unless_marker(text: str) -> str:
    """Replace missing-value markers in ``text`` with null."""
    return f"IF({text} IN ({sql_literals(MISSING_MARKERS)}), NULL, {text})"


def finite(number: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def fill_missing_category(category: str) -> str:
    """Replace a null ``category`` with ``MISSING_CATEGORY``."""
    return f"coalesce({category}, {literal(MISSING_CATEGORY)})"


def is_labelled(target: str) -> str:
    """Check whether the target is 0 or 1. Null and all other codes are considered unlabelled."""
    return f"{target} IN (0, 1)"


def is_decimal(text: str) -> str:
    """Check whether ``text`` is a decimal number, with optional sign, exponent and surrounding spaces."""
    return f"{text} RLIKE {literal(_DECIMAL_PATTERN)}"


def is_bigint(text: str) -> str:
    """Check whether ``text`` is an optionally signed integer that fits in 64 bits."""
    return f"({text} RLIKE {literal(_INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL)"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept '5d', '0x1p3' and 'inf'."""
    return f"IF({is_decimal(text)}, try_cast({text} AS double), NULL)"


def whole_number_or_null(number: str) -> str:
    """Return ``number`` if it is finite and has no fractional part, otherwise null."""
    return f"IF({number} - rint({number}) = 0, {number}, NULL)"


def int_or_null(number: str) -> str:
    """Cast ``number`` to int, returning null if it is not a whole number or does not fit in 32 bits."""
    return f"try_cast({whole_number_or_null(number)} AS int)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
