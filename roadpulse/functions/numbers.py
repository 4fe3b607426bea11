"""Numeric parsing, validation, division and formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# ASCII decimal or scientific notation.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null. (Spark sorts NaN above infinity.)"""
    return F.abs(as_column(value).cast("double")) < INFINITY


def is_positive(value: Column | str) -> Column:
    """Check whether a value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < INFINITY)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def are_numbers(*texts: Column | str, allow_infinite: bool = False) -> Column:
    """Check whether all strings use decimal or scientific notation, ignoring surrounding spaces; null if any is null.

    A plain cast is too permissive: it also accepts ``NaN``, ``1.5d`` and hexadecimal floats.
    """
    number_pattern = (
        rf" *+(?:{_DECIMAL}|-?inf) *+" if allow_infinite else rf" *+{_DECIMAL} *+"
    )
    # A single regex match on the concatenated strings is much cheaper than one per column.
    concatenated = F.concat(*[part for text in texts for part in (text, F.lit(";"))])
    return concatenated.rlike(rf"\A(?:{number_pattern};){{{len(texts)}}}\z")


def parse_number(text: Column | str, allow_infinite: bool = False) -> Column:
    """Parse a string as a double; null unless it passes :func:`are_numbers`."""
    return F.when(
        are_numbers(text, allow_infinite=allow_infinite),
        as_column(text).try_cast("double"),
    )


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half to even to two decimal places."""
    scaled = as_column(part).cast("long") * 10_000
    whole = as_column(whole)
    hundredths = floor_div(scaled, whole)
    twice_remainder = scaled % whole * 2
    round_up = (twice_remainder > whole) | (
        (twice_remainder == whole) & (hundredths % 2 == 1)
    )
    return (hundredths + round_up.cast("long")) / 100.0


def fixed_text(value: Column | str, decimals: int) -> Column:
    """Format a value to a fixed number of decimal places, rounding half to even and preserving nulls."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", as_column(value), F.lit(pattern))


def bulk_fixed_text(value: Column | str, decimals: int) -> Column:
    """Format a double exactly like :func:`fixed_text`, but faster in bulk. Supports up to six decimal places.

    The fast path formats a scaled integer. It falls back to the slower formatter only where the output could
    differ: values that are very large, are near a rounding tie, or round to a possibly signed zero.
    """
    scaled = as_column(value) * float(10**decimals)
    rounded = F.rint(scaled)
    use_fast_path = (
        (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e12) & (rounded != 0)
    )
    decimal_value = rounded.cast("long").cast("decimal(13, 0)") * F.lit(
        Decimal(1).scaleb(-decimals)
    )
    return F.when(use_fast_path, decimal_value.cast("string")).otherwise(
        fixed_text(value, decimals)
    )


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the arguments to a uniform value in [0, 1), so results are reproducible across retries."""
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)
