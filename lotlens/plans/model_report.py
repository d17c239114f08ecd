"""The model report: per make and model, the number of listings, the lowest,
highest and mean price, and the model years present.

One implementation serves every variant of the report. The variants differ
in how keys are treated, which prices count, how the mean is rounded and how
years are rendered; each difference is a keyword option, and a preset is a
named bundle of options:

``default``
    keys as stored, rows need make, model, a non-NaN price and a year; mean
    rounded half-up to 2 places; ascending year array; ordered by keys.
``mapreduce``
    keys trimmed of white space and upper-cased before grouping; blank keys
    dropped.
``hive``
    a price counts when its text starts with a digit (so negative and NaN
    prices do not); prices narrowed to 32-bit floats.
``rdd``
    a missing make or model is kept as an empty key; no row order.
``sql``
    unrounded mean, the count column named ``count``, years as ``;``-joined
    text in ``years_list``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.keys import normalize_key
from lotlens.functions.numbers import is_number, narrow_to_float, starts_with_digit
from lotlens.operators.aggregates import price_year_summary
from lotlens.operators.columns import order_by_keys
from lotlens.operators.filters import all_of

KEYS = ("make_name", "model_name")

MODEL_PRESETS: dict[str, dict[str, Any]] = {
    "default": {},
    "mapreduce": {"normalize_keys": True, "drop_blank_keys": True},
    "hive": {"price_rule": "leading_digit", "price_type": "float"},
    "rdd": {"missing_key": "empty", "order": False},
    "sql": {
        "mean_scale": None,
        "years_format": "text",
        "years_sep": ";",
        "count_name": "count",
        "years_name": "years_list",
    },
}

_DEFAULTS: dict[str, Any] = {
    "normalize_keys": False,
    "drop_blank_keys": False,
    "missing_key": "drop",
    "price_rule": "number",
    "price_type": None,
    "mean_scale": 2,
    "years_format": "array",
    "years_sep": "|",
    "count_name": "num_auto",
    "years_name": "years_present",
    "order": True,
}


def resolve_options(presets: dict[str, dict[str, Any]], defaults: dict[str, Any], preset: str | None, options: dict[str, Any]) -> dict[str, Any]:
    """Defaults, then the preset's options, then explicit keyword options."""
    unknown = set(options) - set(defaults)
    if unknown:
        raise TypeError(f"unknown options: {sorted(unknown)}")
    if preset is not None and preset not in presets:
        raise ValueError(f"unknown preset {preset!r}; choose from {sorted(presets)}")
    return {**defaults, **presets.get(preset or "default", {}), **options}


def model_report_input(df: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """The rows the model report counts, with make, model, price and year
    prepared as the options say."""
    o = resolve_options(MODEL_PRESETS, _DEFAULTS, preset, options)
    make, model = F.col("make_name"), F.col("model_name")
    if o["missing_key"] == "empty":
        make, model = F.coalesce(make, F.lit("")), F.coalesce(model, F.lit(""))
    elif o["missing_key"] != "drop":
        raise ValueError("missing_key must be 'drop' or 'empty'")
    if o["normalize_keys"]:
        make, model = normalize_key(make), normalize_key(model)

    if o["price_rule"] not in ("number", "leading_digit"):
        raise ValueError("price_rule must be 'number' or 'leading_digit'")
    price = narrow_to_float("price") if o["price_type"] == "float" else F.col("price")

    prepared = df.select(make.alias("make_name"), model.alias("model_name"), F.col("price").alias("_raw_price"), price.alias("price"), "year")
    conds = [F.col("make_name").isNotNull(), F.col("model_name").isNotNull(), F.col("year").isNotNull()]
    if o["drop_blank_keys"]:
        conds += [F.col("make_name") != "", F.col("model_name") != ""]
    raw = F.col("_raw_price")
    if o["price_rule"] == "number":
        conds.append(is_number(raw))
    else:
        # The text form of a double: negative values, -0.0 and NaN fail.
        conds.append(F.coalesce(starts_with_digit(raw.cast("string")), F.lit(False)))
    return prepared.where(all_of(conds)).drop("_raw_price")


def model_price_summary(df: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """Per (make_name, model_name): count, min, max and mean price, and years.

    ``df`` needs ``make_name``, ``model_name``, ``price`` and ``year``; other
    columns are pruned before the scan. See the module text for presets.
    """
    o = resolve_options(MODEL_PRESETS, _DEFAULTS, preset, options)
    rows = model_report_input(df, preset, **options)
    out = price_year_summary(
        rows,
        KEYS,
        count_name=o["count_name"],
        mean_scale=o["mean_scale"],
        price_type="float" if o["price_type"] == "float" else None,
    )
    years = F.col("years_present")
    if o["years_format"] == "text":
        years = F.array_join(years, o["years_sep"])
    elif o["years_format"] != "array":
        raise ValueError("years_format must be 'array' or 'text'")
    out = out.select(
        "make_name",
        "model_name",
        o["count_name"],
        "min_price",
        "max_price",
        "avg_price",
        years.alias(o["years_name"]),
    )
    if o["order"]:
        out = order_by_keys(out, KEYS)
    return out


def model_years(df: DataFrame) -> DataFrame:
    """Per (make_name, model_name) as stored: the distinct model years present,
    ascending, and how many there are. Price is not checked."""
    rows = df.where(F.col("make_name").isNotNull() & F.col("model_name").isNotNull() & F.col("year").isNotNull())
    distinct = rows.select(*KEYS, "year").distinct()
    return distinct.groupBy(*KEYS).agg(F.sort_array(F.collect_list("year")).alias("years_present")).select(
        *KEYS, "years_present", F.size("years_present").alias("n_years")
    )
