"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from typing import Any


def norm(v: Any) -> Any:
    """A hashable, comparable form of a value (floats rounded to 9 digits)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_equal(got: list, expected: list, ordered: bool = False) -> tuple[bool, str]:
    g = [norm(tuple(r)) for r in got]
    e = [norm(tuple(r)) for r in expected]
    if ordered:
        if g == e:
            return True, ""
        for i, (a, b) in enumerate(zip(g, e)):
            if a != b:
                return False, f"row {i}: got {a!r}, expected {b!r}"
        return False, f"{len(g)} rows, expected {len(e)}"
    cg, ce = Counter(g), Counter(e)
    if cg == ce:
        return True, ""
    missing = list((ce - cg).elements())[:3]
    extra = list((cg - ce).elements())[:3]
    return False, f"{len(g)} rows vs {len(e)}; missing {missing!r}; extra {extra!r}"
