"""Strict parsers for the feed's string fields. Malformed input returns null and never raises.

Spark's own casts accept more than the feed's formats allow (non-ASCII digits, '2024-6-1'), so each
cast is guarded by a regex. That also keeps the results independent of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER = r"^\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL = r"^\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_NOT_FINITE = r"(?i)^\s*+[+-]?(?:nan|infinity)\s*+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Smaller values underflow any decimal type. Rescaling one like 1e-999999999 would stall a task.
_NEAR_ZERO = 1e-40


def has_text(*columns: str) -> Column:
    """Return true if none of the columns is null or ''."""
    return F.expr(
        " AND ".join(f"(`{name}` IS NOT NULL AND `{name}` != '')" for name in columns)
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding whitespace; '2020.0' is invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def remove_spaces(text: Column) -> Column:
    """Remove spaces used as thousands separators. Non-breaking spaces and commas are preserved."""
    return F.replace(text, F.lit(" "), F.lit(""))


def is_decimal(text: Column) -> Column:
    """Return true for a number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL)


def is_not_finite(text: Column) -> Column:
    """Return true for NaN and Infinity, which are parseable but always out of range."""
    return text.rlike(_NOT_FINITE)


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Cast text that passed `is_decimal` to `decimal_type`, rounding half up; null on overflow."""
    underflows = text.contains("-") & (F.abs(text.try_cast("double")) < _NEAR_ZERO)
    return F.when(underflows, F.lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )


def is_strictly_between(text: Column, rounded: Column, low: int, high: int) -> Column:
    """Check whether the number in `text` is strictly between two non-negative integer bounds.

    `rounded` is that number rounded to cents, and is used for the comparison unless it equals a
    bound. In that case the original digits determine the rounding direction, at any precision:
    0.004 and 9999999.995 are both between 0 and 10000000.
    """
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))

    def is_rounded_up_to(bound: int) -> Column:
        return (
            digits.startswith(str(bound * 100 - 1)) if bound else text.rlike(r"^\s*-")
        )

    return (
        F.when(
            rounded == low, ~is_rounded_up_to(low) & (digits != str(low).rstrip("0"))
        )
        .when(rounded == high, is_rounded_up_to(high))
        .otherwise(rounded.isNotNull() & rounded.between(low, high))
    )
