"""Reading numbers from text, rounding, and narrowing.

Raw exports hold numbers as text with dirt such as ``n/a``, ``12abc``,
``1_000``, ``$21,000`` or ``2019.0``. The readers here never throw: text that
is not a number gives NULL. The grammar is explicit rather than left to a
cast, because casts accept things the export jobs rejected (``12f`` reads as
12.0 in a Java cast) and reject things they accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; white space allowed around it.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The one special value that reads as a number: NaN (any case, optional sign).
NAN_TEXT = r"^\s*[+-]?(?i:nan)\s*$"

# Integer: optional sign and digits only; white space allowed around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Starts with an ASCII digit; nothing after the first character is checked.
LEADING_DIGIT_TEXT = r"^[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(text: Column | str, finite_only: bool = False) -> Column:
    """Text to double, NULL when it is not a number.

    A number is an optional sign, digits with an optional fraction (or a bare
    fraction) and an optional exponent, with white space around it; ``NaN``
    reads as NaN. Infinity, ``12abc``, ``1_000`` and ``$21,000`` do not
    read. With ``finite_only`` NaN and values that overflow to infinity are
    NULL as well.
    """
    t = _col(text)
    core = F.trim(t, F.lit(" \t\n\u000b\f\r"))
    number = F.when(t.rlike(DECIMAL_TEXT), core.try_cast("double"))
    if finite_only:
        return F.when(F.abs(number) != F.lit(float("inf")), number)
    return number.when(t.rlike(NAN_TEXT), F.lit(float("nan")))


def parse_integer(text: Column | str, dtype: str = "bigint") -> Column:
    """Text to an integer type, NULL when it is not sign-and-digits or overflows."""
    t = _col(text)
    core = F.trim(t, F.lit(" \t\n\u000b\f\r"))
    return F.when(t.rlike(INTEGER_TEXT), core.try_cast(dtype))


def starts_with_digit(text: Column | str) -> Column:
    """True when the text begins with an ASCII digit (``12abc`` and ``0`` pass,
    ``-5``, ``.5`` and `` 18500`` fail)."""
    return _col(text).rlike(LEADING_DIGIT_TEXT)


def round_half_up(value: Column | str, scale: int | None) -> Column:
    """Round half away from zero to ``scale`` places; ``None`` leaves the value.

    Spark rounds the shortest decimal form of a double, so 2.675 gives 2.68.
    """
    v = _col(value)
    return v if scale is None else F.round(v, scale)


def is_number(value: Column | str) -> Column:
    """Not NULL and not NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_positive(value: Column | str) -> Column:
    """Not NULL, not NaN and above zero (Spark orders NaN above every number,
    so NaN must be excluded explicitly)."""
    v = _col(value)
    return is_number(v) & (v > 0)


def narrow_to_float(value: Column | str) -> Column:
    """Nearest 32-bit float. 19999.9995 narrows to 20000.0."""
    return _col(value).cast("float")
