"""Lenient parsing of feed text into numbers and dates.

Feed files are hand-made and dirty.  A value that cannot be read becomes NULL
instead of failing the load, and the rules below are applied identically by
every cleaning step.  All of them are built-in Spark expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding characters ignored by number parsing: whitespace and control
# characters, the same set Spark's own text-to-number cast trims.
_PAD = r"[\p{javaWhitespace}\x00-\x1f\x7f-\x9f]*"

# An optionally signed decimal numeral: sign, integer digits, optional fraction.
NUMERAL_PATTERN = rf"^{_PAD}([+-]?)([0-9]*)(\.[0-9]*)?{_PAD}$"

# A plain or exponent-notation decimal number in ASCII digits.
DECIMAL_PATTERN = rf"^{_PAD}([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?){_PAD}$"

# Exactly eight digits, read as yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text to an integer type, truncating any fraction toward zero.

    Surrounding blanks are ignored, an optional sign is read, and a fraction is
    dropped ('4.0' gives 4, '-3.7' gives -3).  Blank text, words, exponents and
    values outside the target type's range give NULL.
    """
    c = _as_column(c)
    sign = F.regexp_extract(c, NUMERAL_PATTERN, 1)
    whole = F.regexp_extract(c, NUMERAL_PATTERN, 2)
    fraction = F.regexp_extract(c, NUMERAL_PATTERN, 3)
    has_digit = (F.length(whole) + F.length(fraction)) > 1
    readable = c.rlike(NUMERAL_PATTERN) & (has_digit | (F.length(whole) > 0))
    truncated = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))
    # Plain integers take the direct cast; only other shapes pay for the pattern.
    return F.coalesce(c.try_cast(type_name), F.when(readable, truncated.try_cast(type_name)))


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit int; see :func:`lenient_integer`."""
    return lenient_integer(c, "int")


def lenient_smallint(c: Column | str) -> Column:
    """Text to a 16-bit smallint; see :func:`lenient_integer`."""
    return lenient_integer(c, "smallint")


def _decimal(c: Column | str, type_name: str) -> Column:
    c = _as_column(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast(type_name))


def coordinate(c: Column | str) -> Column:
    """Text to a six-decimal coordinate, decimal(9,6).

    Blanks around the number are ignored and exponent notation is accepted.
    The value is rounded half away from zero; text that is not a number, or a
    rounded magnitude of 1000 or more, gives NULL.
    """
    return _decimal(c, "decimal(9,6)")


def raw_decimal(c: Column | str) -> Column:
    """Text to decimal(38,18) for the raw tables; NULL when not a number."""
    return _decimal(c, "decimal(38,18)")


def compact_date(c: Column | str) -> Column:
    """Eight-digit yyyyMMdd text to a date; any other text or an impossible date gives NULL."""
    c = _as_column(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
