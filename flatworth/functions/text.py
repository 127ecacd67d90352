"""Parse numbers and flags from text. Invalid input returns null or 0 instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for numbers embedded in listing text and for fully numeric fields.
NUMBER_PATTERN = r"[0-9.]+"
NUMBER_PAIR_PATTERN = (
    r"(?<![0-9])([0-9]++)\p{IsWhite_Space}*+/\p{IsWhite_Space}*+([0-9]+)"
)
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def extract_first_number(text: Column) -> Column:
    """Parse the first sequence of digits and dots as a double: '92 m²' gives 92, '1.2.3' gives null."""
    return F.nullif(F.regexp_extract(text, NUMBER_PATTERN, 0), F.lit("")).try_cast(
        "double"
    )


def extract_number_pair(text: Column) -> tuple[Column, Column]:
    """Extract both integers from the first 'digits / digits' match: '5 / 12' gives 5 and 12."""
    left, right = (
        F.nullif(
            F.regexp_extract(text, NUMBER_PAIR_PATTERN, group), F.lit("")
        ).try_cast("int")
        for group in (1, 2)
    )
    return left, right


def strict_integer(text: Column) -> Column:
    """Parse the entire string as a 64-bit integer. Unlike a cast, this rejects spaces and a plus sign."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_decimal(text: Column, signed: bool = True) -> Column:
    """Parse the entire string as a double. Unlike a cast, this rejects exponents, 'Infinity' and spaces."""
    return F.when(
        text.rlike(DECIMAL_PATTERN if signed else UNSIGNED_DECIMAL_PATTERN),
        text.try_cast("double"),
    )


def flag_equals(value: Column, expected: str) -> Column:
    """Return 1 if the value equals `expected`, otherwise 0 (including for null)."""
    return value.eqNullSafe(expected).cast("int")


def flag_present(value: Column) -> Column:
    """Return 1 if the value is non-null, otherwise 0. Used for badges where null means "no"."""
    return value.isNotNull().cast("int")


def strict_utc_time(text: Column) -> Column:
    """A real UTC time written like '2026-01-31 09:05:00', else null."""
    matches_format = text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp"))
