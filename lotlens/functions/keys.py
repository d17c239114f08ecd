"""Make and model keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import UNICODE_SPACE

_LEADING = "^[" + UNICODE_SPACE + "]+"
_TRAILING = "[" + UNICODE_SPACE + "]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text: Column | str) -> Column:
    """Remove Unicode white space (spaces, tabs, line breaks, other separators)
    at both ends. Spark's ``trim`` removes only the space character."""
    return F.regexp_replace(F.regexp_replace(_col(text), _LEADING, ""), _TRAILING, "")


def ltrim_space(text: Column | str) -> Column:
    """Remove Unicode white space at the start only."""
    return F.regexp_replace(_col(text), _LEADING, "")


def normalize_key(text: Column | str) -> Column:
    """Trim white space at both ends, then upper-case with full Unicode rules
    (``ß`` becomes ``SS``), so ``' corvane\\t'``, ``CORVANE`` and ``Corvane``
    give one key. NULL stays NULL; a blank value becomes ``''``."""
    return F.upper(trim_space(text))


def is_blank(text: Column | str) -> Column:
    """True when the value is NULL or has nothing but white space."""
    return _col(text).isNull() | (trim_space(text) == F.lit(""))
