"""Document fingerprints: one-permutation MinHash with packed low bits.

Everything is DataFrame expressions. Each shingle of a text is hashed once; the
hash's top bits name its bin and the least hash of each bin is kept. A bin
without shingles borrows from a bin picked for it by a fixed random sequence,
the same for every text (optimal densification). Of each value only the low
bits are stored, and the likeness of two fingerprints is corrected for the
matches that so few bits give by chance.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text
from lotlens.sources.tables import read_table

SHINGLE = 5
BINS = 256
BITS = 4  # one hexadecimal digit for each bin
BIN_SHIFT = 63 - 8
NOTHING = (1 << BIN_SHIFT) - 1  # stands in an empty bin
#: Bins that an empty one looks at one by one before it looks at all others.
NEAR = 8
#: Text characters in one range of ids.
RANGE_CHARS = 24 << 20


def numbers(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def place(b: Column | int, k: Column | int) -> Column | int:
    """The k-th bin in the order of bin b."""
    return (b * 101 + 13 + k * ((b * 167 + 59) % (BINS // 2) * 2 + 1)) % BINS


def with_codes(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as an array of BINS small numbers.

    Shingles are five lower-cased words in a row, or all words of a shorter
    text; all texts without words have the same one.
    """
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.when(F.size("__words") > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("__words") - SHINGLE, F.lit(0))),
        # Beyond the end of a short text there are nulls, which don't change a hash.
        lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get("__words", i + k) for k in range(SHINGLE))), 1),
    )).otherwise(F.array().cast("array<long>"))
    # With a last value in every bin, no bin is missing from the sorted hashes.
    ends = F.array(*(F.lit(((b + 1) << BIN_SHIFT) - 1).cast("long") for b in range(BINS)))
    sorted_, bins = F.col("__sorted"), F.col("__bins")
    least = F.filter(sorted_, lambda x, i: (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(sorted_, i - 1), BIN_SHIFT)))

    full = F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(NOTHING)) != NOTHING, x))

    def borrowed(b: Column) -> Column:
        """From the first full bin in bin b's own order, which visits every bin
        once; hashed with b, so that one shingle doesn't give all bins equal bits."""
        near = (F.get(bins, F.get(numbers([place(i, k) for i in range(BINS)]), b)) for k in range(NEAR))
        far = F.transform(numbers(range(NEAR, BINS)), lambda k: F.get(bins, place(b, k)))
        return F.xxhash64(F.coalesce(*near, F.get(F.filter(far, lambda x: x.isNotNull()), 0)), b)

    code = F.transform(bins, lambda x, b: F.coalesce(x, borrowed(b)).bitwiseAND(F.lit((1 << BITS) - 1)).cast("byte"))
    return (
        frame.withColumn("__words", words)
        .withColumn("__sorted", F.sort_array(F.concat(hashes, ends)))
        .withColumn("__bins", full)
        .withColumn(name, code)
        .drop("__words", "__sorted", "__bins")
    )


def packed(codes: str) -> Column:
    """The stored form: one hexadecimal digit for each bin."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.hex(c))), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles (Jaccard), from 0 to 1."""
    chance = 1 / (1 << BITS)
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(rows: DataFrame, key: str, columns: list[str], size: str) -> DataFrame:
    """Add ``next_<column>`` of the row with the next higher key (after the last: the first).

    Keys are cut into ranges of about RANGE_CHARS by ``size``, and each range is
    ordered by itself. The first row of a range is also sent to the range before it.
    """
    light = rows.select(F.col(key).alias("key"), F.col(size).alias("size"))
    total = light.agg(F.sum("size")).first()[0] or 0
    n = int(total // RANGE_CHARS) + 1
    cuts = light.agg(F.percentile_approx("key", [i / n for i in range(1, n)], max(10_000, 20 * n))).first()[0] if n > 1 else []
    cuts = sorted({*(cuts or [])})
    # How many cuts lie at or below the key, by binary search.
    table = F.array(*(F.lit(c).cast("long") for c in cuts)) if cuts else F.array().cast("array<long>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(cuts).bit_length())))))

    def range_of(column: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= column, at + step).otherwise(at))

    heads = sorted(tuple(r) for r in light.groupBy(range_of(F.col("key")).alias("range")).agg(F.min("key")).collect())  # a row for each range
    before = {r: heads[i - 1][0] for i, (r, _) in enumerate(heads)}
    first = dict(heads)
    by_range = range(len(cuts) + 1)
    is_head = F.get(F.array(*(F.lit(first.get(r)).cast("long") for r in by_range)), F.col("range")) == F.col(key)
    previous = F.get(F.array(*(F.lit(before.get(r)).cast("int") for r in by_range)), F.col("range"))
    own, sent = F.struct(F.col("range").alias("to"), F.lit(False).alias("sent")), F.struct(previous.alias("to"), F.lit(True).alias("sent"))
    inside = Window.partitionBy("to").orderBy("sent", key, F.xxhash64(*columns))
    return (
        rows.withColumn("range", range_of(F.col(key)))
        .withColumn("place", F.explode(F.when(is_head, F.array(own, sent)).otherwise(F.array(own))))
        .select(*rows.columns, "place.*")
        .select("*", *(F.lead(c).over(inside).alias(f"next_{c}") for c in columns))
        .where("not sent")
        .drop("to", "sent")
    )


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint of every row's whole text; null and empty texts
    have the same one, repeated rows and equal texts equal fingerprints."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    return with_codes(texts, "text", "codes").select("doc_id", packed("codes").alias("fingerprint"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints answer to an edit.

    The edited text has the last quarter of the characters replaced by the
    first as many of the document with the next integer id (after the last: the
    first). Null ids come first; equal ids follow in a fixed order.
    """
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))
    pairs = with_next(with_codes(texts, "text", "codes"), "key", ["text", "codes"], "n_chars")
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    return with_codes(pairs.withColumn("edited", edited).drop("text", "next_text"), "edited", "edited_codes").select(
        "doc_id", "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("codes").alias("fingerprint"),
        packed("edited_codes").alias("edited_fingerprint"),
        likeness("codes", "edited_codes").alias("near_edited"),
        likeness("codes", "next_codes").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
