"""Percentages, clipping, binning and number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column | int) -> Column:
    """Return 100 * part / total, or null if the total is 0."""
    return F.try_divide(part * 100.0, F.lit(total))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage of two counts, rounded half to even at one decimal without floating-point error."""
    tenths = F.call_function("div", part * 1000, total)
    remainder = (part * 1000) % total
    should_round_up = (remainder * 2 > total) | (
        (remainder * 2 == total) & (tenths % 2 == 1)
    )
    return (tenths + should_round_up.cast("int")) / 10


def clip_upper(value: Column, limit: Column | float | None) -> Column:
    """Cap values at `limit`, preserving nulls."""
    return F.when(value > F.lit(limit), F.lit(limit)).otherwise(value)


def bin_index(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the value's bin index among `n_bins` equal-width bins between `low` and `high`.

    Values at or beyond a bound are clamped to the outer bins. If the range has zero width, all fall in bin 0.
    """
    index = F.greatest(
        F.least(F.floor(n_bins * (value - low) / (high - low)), F.lit(n_bins - 1)),
        F.lit(0),
    )
    return F.when(high > low, index).otherwise(0).cast("int")


def bin_edge(index: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the lower edge of a bin assigned by `bin_index`."""
    return low + index * (high - low) / n_bins


def format_number(
    value: Column, decimals: int = 0, thousands: str = "", unit: str = ""
) -> Column:
    """Format a number for display, rounding half to even and ignoring the system locale."""
    formatted = F.format_number(F.bround(value, decimals), decimals)
    return F.concat(F.replace(formatted, F.lit(","), F.lit(thousands)), F.lit(unit))
