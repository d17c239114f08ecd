"""The band report: per city and model year, for each of three price bands,
the number of listings, the mean days on market and the three most frequent
description words.

Plan shape, chosen for large inputs:

1. Band the rows once (a projection: city, year, band, days, description).
2. One aggregation per (city, year, band, word): every row contributes one
   row per word occurrence and one word-less row carrying its days on
   market, so the same pass yields the band statistics and the word counts.
   It is combined on the map side, and keyed by the word, so a band holding
   a third of all rows still spreads over every task.
3. One ranked window per band: the statistics row first, then the words by
   count and word; ``row_number() <= k + 1`` lets Spark keep at most
   ``k + 1`` rows per band on both sides of the shuffle.
4. Fold per (city, year): the ranked rows (at most ``1 + k`` per band) are
   folded with conditional aggregates into the wide report, which does the
   work of a join and a pivot in one small aggregation.

The plan is a single line of stages: the input is read once and nothing is
computed twice.

Variants of the report are keyword options bundled into presets:

``default``
    rows need city, year and a non-NaN price; ``words`` rule; mean days to
    1 place; words joined by a space, NULL when a band has none; absent bands
    NULL; ordered by city and year.
``mapreduce``
    rows also need days on market; leading white space is removed from the
    city and empty cities dropped; a NULL year forms its own group; a band
    without words has ``''``; a band without rows gives 0, 0.0 and ``''``;
    column names without ``fascia_``; ordered with NULL years first.
``hive``
    ``ascii_words`` rule (pieces of 2+ ASCII word characters); a band with
    rows but no words has ``''``; no row order.
``rdd``
    rows need days on market; a NULL city becomes ``''``; ``strip_punct``
    rule; mean days to 2 places; words joined by two spaces; bands without
    words are left out, and so are cities and years left with no band.
``sql``
    no row is dropped; NULL and NaN prices fall in the top band; NULL cities
    and years are groups of their own, whose words are NULL;
    ``strip_punct_ascii`` rule; unrounded mean in ``avg_daysonmarket_*``;
    words joined by ``, ``.

``spread=True`` redistributes the banded rows before their words are counted,
if the session asks for it; use it on direct table or file scans (see
:func:`lotlens.operators.partitioning.spread_over_cores`).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.bands import BAND_LABELS, price_band
from lotlens.functions.keys import ltrim_space
from lotlens.functions.numbers import is_number, round_half_up
from lotlens.functions.text import tokenizer
from lotlens.operators.aggregates import collect_ranked, term_frequency, top_k_per_group, top_terms
from lotlens.operators.columns import order_by_keys
from lotlens.operators.filters import all_of
from lotlens.operators.partitioning import spread_over_cores
from lotlens.operators.pivot import band_columns, fill_missing_bands
from lotlens.plans.model_report import resolve_options

GROUP = ("city", "year")
BAND_GROUP = ("city", "year", "fascia")

BAND_PRESETS: dict[str, dict[str, Any]] = {
    "default": {},
    "mapreduce": {
        "city_rule": "ltrim_nonempty",
        "year_rule": "keep",
        "drop_missing_days": True,
        "wordless_band": "empty",
        "empty_band": "zero",
        "column_style": "plain",
    },
    "hive": {"tokenizer": "ascii_words", "wordless_band": "empty", "order": False},
    "rdd": {
        "city_rule": "empty_if_null",
        "drop_missing_days": True,
        "tokenizer": "strip_punct",
        "mean_scale": 2,
        "word_sep": "  ",
        "wordless_band": "drop",
        "order": False,
    },
    "sql": {
        "city_rule": "keep",
        "year_rule": "keep",
        "price_rule": "keep",
        "tokenizer": "strip_punct_ascii",
        "mean_scale": None,
        "word_sep": ", ",
        "column_style": "sql",
        "words_for_null_keys": False,
        "order": False,
    },
}

_DEFAULTS: dict[str, Any] = {
    "city_rule": "not_null",
    "year_rule": "not_null",
    "price_rule": "number",
    "drop_missing_days": False,
    "tokenizer": "words",
    "k": 3,
    "mean_scale": 1,
    "word_sep": " ",
    "wordless_band": "null",
    "empty_band": "null",
    "column_style": "fascia",
    "words_for_null_keys": True,
    "order": True,
    "spread": False,
}


def _options(preset: str | None, options: dict[str, Any]) -> dict[str, Any]:
    return resolve_options(BAND_PRESETS, _DEFAULTS, preset, options)


def banding(preset: str | None = None, **options: Any) -> tuple[Column, Column, Column]:
    """Whether the options count a row, and the row's ``city`` and ``fascia``."""
    o = _options(preset, options)
    city = F.col("city")
    conds: list[Column] = []
    rule = o["city_rule"]
    if rule == "not_null":
        conds.append(city.isNotNull())
    elif rule == "ltrim_nonempty":
        city = ltrim_space(city)
        conds.append(city.isNotNull() & (city != ""))
    elif rule == "empty_if_null":
        city = F.coalesce(city, F.lit(""))
    elif rule != "keep":
        raise ValueError("city_rule must be not_null, ltrim_nonempty, empty_if_null or keep")
    if o["year_rule"] == "not_null":
        conds.append(F.col("year").isNotNull())
    elif o["year_rule"] != "keep":
        raise ValueError("year_rule must be not_null or keep")
    if o["price_rule"] == "number":
        conds.append(is_number("price"))
        band = price_band("price")
    elif o["price_rule"] == "keep":
        band = price_band("price", unpriced_band=BAND_LABELS[2])
    else:
        raise ValueError("price_rule must be number or keep")
    if o["drop_missing_days"]:
        conds.append(F.col("daysonmarket").isNotNull())
    return all_of(conds), city.alias("city"), band.alias("fascia")


def banded_rows(df: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """The rows the band report counts: ``city, year, fascia, daysonmarket,
    description`` after the row rules of the options."""
    counted, city, band = banding(preset, **options)
    rows = df.where(counted).select(city, "year", band, "daysonmarket", "description")
    return spread_over_cores(rows) if _options(preset, options)["spread"] else rows


def band_statistics(rows: DataFrame, mean_scale: int | None = 1) -> DataFrame:
    """Per (city, year, fascia): ``num_auto`` rows and ``avg_days``, the mean of
    the non-NULL days on market (NULL when there are none)."""
    return rows.groupBy(*BAND_GROUP).agg(
        F.count(F.lit(1)).alias("num_auto"),
        round_half_up(F.avg("daysonmarket"), mean_scale).alias("avg_days"),
    )


def band_tokens(rows: DataFrame, rule: str = "words", with_position: bool = False) -> DataFrame:
    """One row per word occurrence: ``city, year, fascia, term`` (and the
    1-based ``position`` of the word in its description)."""
    tokens = tokenizer(rule)("description")
    if with_position:
        return rows.select(*BAND_GROUP, F.posexplode(tokens).alias("position", "term")).withColumn(
            "position", (F.col("position") + 1).cast("int")
        )
    return rows.select(*BAND_GROUP, F.explode(tokens).alias("term"))


def band_counts(rows: DataFrame, rule: str = "words") -> DataFrame:
    """One aggregation for statistics and words: per (city, year, fascia,
    term) the count ``n``, plus ``days_sum`` and ``days_n`` on the rows
    whose ``term`` is NULL.

    Every banded row contributes one row with a NULL term (carrying its days
    on market) and one row per word occurrence, so the NULL-term rows hold
    the band statistics and the others the word counts. The input is read
    once, and the aggregation is combined on the map side.
    """
    return count_terms(rows.select(*BAND_GROUP, "daysonmarket", row_terms(rule).alias("terms")), BAND_GROUP)


def row_terms(rule: str = "words") -> Column:
    """NULL, which stands for the row itself, and the description's words."""
    words = F.coalesce(tokenizer(rule)("description"), F.array().cast("array<string>"))
    return F.concat(F.array(F.lit(None).cast("string")), words)


def count_terms(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """:func:`band_counts` of rows that list their ``terms``, per ``group``."""
    exploded = rows.select(*group, "daysonmarket", F.explode("terms").alias("term"))
    days = F.when(F.col("term").isNull(), F.col("daysonmarket"))
    return exploded.groupBy(*group, "term").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
    )


def stats_from_counts(counts: DataFrame, mean_scale: int | None = 1) -> DataFrame:
    """Band statistics (``num_auto``, ``avg_days``) from :func:`band_counts`."""
    return counts.where(F.col("term").isNull()).select(
        *BAND_GROUP, F.col("n").alias("num_auto"), _mean_days(mean_scale).alias("avg_days")
    )


def top_terms_from_counts(counts: DataFrame, k: int = 3) -> DataFrame:
    """Ranked top words (``rank``, ``term``, ``freq``) from :func:`band_counts`."""
    freq = counts.where(F.col("term").isNotNull()).select(*BAND_GROUP, "term", F.col("n").alias("freq"))
    return top_terms(freq, BAND_GROUP, k).select(*BAND_GROUP, F.col("rank").cast("int").alias("rank"), "term", "freq")


def _mean_days(mean_scale: int | None) -> Column:
    mean = F.col("days_sum").cast("double") / F.col("days_n")
    return round_half_up(F.when(F.col("days_n") > 0, mean), mean_scale)


def stacked_from_counts(counts: DataFrame, k: int = 3, mean_scale: int | None = 1) -> DataFrame:
    """Each band's statistics row and top ``k`` words, in one ranked pass.

    The band's NULL-term row is ordered first and its words after it (by
    count descending, then word), so ``row_number() <= k + 1`` keeps the
    statistics and the top words together. One window over the counts does
    what a split into statistics and words plus a join would do, and Spark
    limits every band to ``k + 1`` rows on both sides of its shuffle.
    Returns ``city, year, fascia, num_auto, avg_days, rank, term``, with the
    statistics on the NULL-term row and ranks 1..k on the word rows.
    """
    order = [F.col("term").isNull().desc(), F.col("n").desc(), F.col("term").asc()]
    ranked = top_k_per_group(counts, BAND_GROUP, order, k + 1, rank="_pos")
    is_stats = F.col("term").isNull()
    return ranked.select(
        *BAND_GROUP,
        F.when(is_stats, F.col("n")).alias("num_auto"),
        F.when(is_stats, _mean_days(mean_scale)).alias("avg_days"),
        F.when(~is_stats, (F.col("_pos") - 1).cast("int")).alias("rank"),
        "term",
    )


def band_term_frequency(rows: DataFrame, rule: str = "words") -> DataFrame:
    """Per (city, year, fascia, term): ``freq``, every occurrence counted."""
    return term_frequency(band_tokens(rows, rule), BAND_GROUP)


def band_top_terms(rows: DataFrame, rule: str = "words", k: int = 3) -> DataFrame:
    """The ``k`` most frequent words per band: ``city, year, fascia, rank,
    term, freq``, by count descending and then word."""
    return top_terms(band_term_frequency(rows, rule), BAND_GROUP, k).select(
        *BAND_GROUP, F.col("rank").cast("int").alias("rank"), "term", "freq"
    )


def stack_parts(stats: DataFrame, top: DataFrame) -> DataFrame:
    """Stack band statistics (``num_auto, avg_days``) and ranked words
    (``rank, term``) into the shape of :func:`stacked_from_counts`."""
    return stats.select(
        *BAND_GROUP,
        "num_auto",
        "avg_days",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"),
    ).unionByName(
        top.select(
            *BAND_GROUP,
            F.lit(None).cast("bigint").alias("num_auto"),
            F.lit(None).cast("double").alias("avg_days"),
            F.col("rank").cast("int").alias("rank"),
            "term",
        )
    )


def fold_bands(stacked: DataFrame, sep: str, bands: tuple[str, ...] | None = BAND_LABELS) -> DataFrame:
    """Fold stacked statistics and ranked words into one row per (city,
    year) with ``<measure>__<band>`` columns, or with ``bands=None`` into
    one row per (city, year, fascia).

    Each band holds at most ``1 + k`` stacked rows, so this aggregation is
    small; the words are sorted by rank inside each group.
    """

    def words(match: Column, name: str) -> Column:
        ranked = F.array_sort(F.collect_list(F.when(match & F.col("term").isNotNull(), F.struct("rank", "term"))))
        terms = F.transform(ranked, lambda x: x["term"])
        return F.when(F.size(terms) > 0, F.array_join(terms, sep)).alias(name)

    if bands is None:
        return stacked.groupBy(*BAND_GROUP).agg(
            F.max("num_auto").alias("num_auto"), F.max("avg_days").alias("avg_days"), words(F.lit(True), "top3_terms")
        )
    stats = band_columns("fascia", bands, ["num_auto", "avg_days"])
    return stacked.groupBy(*GROUP).agg(*stats, *[words(F.col("fascia") == b, f"top3_terms__{b}") for b in bands])


def band_report(df: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """Per (city, year): for each band, count, mean days and top words.

    ``df`` needs ``city``, ``year``, ``price``, ``daysonmarket`` and
    ``description``. See the module text for the presets.
    """
    o = _options(preset, options)
    counts = band_counts(banded_rows(df, preset, **options), o["tokenizer"])
    return band_report_from_counts(counts, preset, **options)


def band_report_from_counts(counts: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """The report from :func:`band_counts` output (also the state of the
    streaming report)."""
    o = _options(preset, options)
    return band_report_from_stacked(stacked_from_counts(counts, o["k"], o["mean_scale"]), preset, **options)


def band_report_from_parts(stats: DataFrame, top: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """The report from separate band statistics and ranked top words."""
    return band_report_from_stacked(stack_parts(stats, top), preset, **options)


def band_report_from_stacked(stacked: DataFrame, preset: str | None = None, **options: Any) -> DataFrame:
    """Fold stacked statistics and words into the report and apply the
    output options of ``preset``."""
    o = _options(preset, options)
    if not o["words_for_null_keys"]:
        null_key = F.col("city").isNull() | F.col("year").isNull()
        stacked = stacked.where(~(null_key & F.col("term").isNotNull()))
    wide = fold_bands(stacked, o["word_sep"])

    style = o["column_style"]
    if style == "fascia":
        names = {"num_auto": "num_auto_fascia_{}", "avg_days": "avg_days_fascia_{}", "top3_terms": "top3_term_fascia_{}"}
    elif style == "plain":
        names = {"num_auto": "num_auto_{}", "avg_days": "avg_days_{}", "top3_terms": "top3_term_{}"}
    elif style == "sql":
        names = {"num_auto": "num_auto_fascia_{}", "avg_days": "avg_daysonmarket_fascia_{}", "top3_terms": "top3_term_fascia_{}"}
    else:
        raise ValueError("column_style must be fascia, plain or sql")
    if o["empty_band"] not in ("null", "zero"):
        raise ValueError("empty_band must be null or zero")

    cols: list[Column] = [F.col("city"), F.col("year")]
    keep_any: list[Column] = []
    for b in BAND_LABELS:
        num, avg, words = F.col(f"num_auto__{b}"), F.col(f"avg_days__{b}"), F.col(f"top3_terms__{b}")
        has_rows = num.isNotNull()
        if o["wordless_band"] == "empty":
            words = F.when(has_rows, F.coalesce(words, F.lit("")))
        elif o["wordless_band"] == "drop":
            has_words = words.isNotNull()
            num, avg = F.when(has_words, num), F.when(has_words, avg)
            keep_any.append(has_words)
        elif o["wordless_band"] != "null":
            raise ValueError("wordless_band must be null, empty or drop")
        cols += [
            num.cast("bigint").alias(names["num_auto"].format(b)),
            avg.cast("double").alias(names["avg_days"].format(b)),
            words.alias(names["top3_terms"].format(b)),
        ]
    out = wide
    if keep_any:
        keep = keep_any[0]
        for c in keep_any[1:]:
            keep = keep | c
        out = out.where(keep)
    out = out.select(*cols)
    if o["empty_band"] == "zero":
        fills: dict[str, object] = {}
        for b in BAND_LABELS:
            fills.update({names["num_auto"].format(b): 0, names["avg_days"].format(b): 0.0, names["top3_terms"].format(b): ""})
        out = fill_missing_bands(out, fills)
    if o["order"]:
        out = order_by_keys(out, GROUP)
    return out


def band_stats_with_terms(df: DataFrame, keep_wordless: bool = True, k: int = 3, sep: str = " ", spread: bool = False) -> DataFrame:
    """Per (city, year, fascia): count, mean days (1 place) and the top words
    joined by ``sep``. ``keep_wordless=False`` drops bands with no words, as
    an inner join of statistics and words would."""
    stacked = stacked_from_counts(band_counts(banded_rows(df, spread=spread)), k, 1)
    out = fold_bands(stacked, sep, bands=None)
    if not keep_wordless:
        out = out.where(F.col("top3_terms").isNotNull())
    return out.select(*BAND_GROUP, F.col("num_auto").cast("bigint"), F.col("avg_days").cast("double"), "top3_terms")


def top_terms_per_band(df: DataFrame, k: int = 3, spread: bool = False) -> DataFrame:
    """Per (city, year, fascia) with words: the top words as an ordered list."""
    return collect_ranked(band_top_terms(banded_rows(df, spread=spread), k=k), BAND_GROUP, name="top3")
