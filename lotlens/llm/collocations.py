"""Phrases whose words occur together far more often than by chance.

A phrase can only be frequent if its words are, so frequent words get numbers
and texts become runs of such numbers. Phrases of two words are counted first,
then longer ones, each only where both of its shorter parts are frequent.

Counting uses quotient filters. The word numbers of a phrase are packed into a
few bits each and permuted by an invertible function. The leading bits, the
quotient, name the filter that counts the phrase; the other bits, the
remainder, are stored there in full with a count. So filters are compact, spread
any skewed text evenly, and still give back every phrase exactly. Each task
sends its sorted filters on, and those with equal quotients are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.blocks import row_blocks
from lotlens.llm.words import mixed
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

LONGEST = 5
FREQUENT = 100
TOP = 2000
UNKNOWN = "und"

#: Text bytes that one task counts at a time.
BLOCK_BYTES = 16 << 20
#: Phrase occurrences for which one filter is meant.
FILTER_SIZE = 1 << 20
#: Every task holds one bit for each hash of frequent phrases. With far more
#: phrases than bits fewer rare ones are left out early; the result is the same.
MARK_BITS = 26

BREAK = b"."
#: A-Z in lower case, every sign between pieces as BREAK, tabs as spaces.
PLAIN = bytes(46 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

MIX = 0xBF58476D1CE4E5B9
UNMIX = pow(MIX, -1, 1 << 64)


def permuted(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number's image under a fixed permutation that spreads its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(32))


def restored(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`permuted`."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(UNMIX)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(UNMIX)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Packing:
    """How the word numbers of a phrase become 64-bit columns, and back."""

    size: int
    bits: int

    @property
    def each(self) -> int:
        return min(self.size, 64 // self.bits)

    @property
    def width(self) -> int:
        return -(-self.size // self.each)

    def pack(self, words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        columns = [np.zeros(len(starts), np.uint64) for _ in range(self.width)]
        for i in range(self.size):
            columns[i // self.each] |= words[starts + i].astype(np.uint64) << np.uint64(i % self.each * self.bits)
        return [permuted(columns[0] ^ self.rest(columns)), *columns[1:]]

    def unpack(self, columns: list[np.ndarray]) -> np.ndarray:
        plain = [restored(columns[0]) ^ self.rest(columns), *columns[1:]]
        mask = np.uint64((1 << self.bits) - 1)
        return np.stack([(plain[i // self.each] >> np.uint64(i % self.each * self.bits)) & mask for i in range(self.size)], axis=1).astype(np.int64)

    @staticmethod
    def rest(columns: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for column in columns[1:]:
            total = mixed(total + column + np.uint64(MIX))
        return total


def summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    order = np.argsort(columns[0], kind="stable") if len(columns) == 1 else np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    firsts = np.flatnonzero(new)
    return [c[firsts] for c in columns], np.add.reduceat(counts[order], firsts) if len(firsts) else counts


@dataclass(frozen=True)
class Filters:
    """Splits sorted keys into filters by their first ``quotient_bits`` bits."""

    packing: Packing
    quotient_bits: int

    @property
    def first_bytes(self) -> int:
        return -(-(64 - self.quotient_bits) // 8)

    def split(self, columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        quotients = (columns[0] >> np.uint64(63 - self.quotient_bits) >> np.uint64(1)).astype(np.int64)
        entries = np.column_stack([c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 if i else self.first_bytes] for i, c in enumerate(columns)])
        limits = np.append(np.flatnonzero(np.append(True, np.diff(quotients) != 0)), len(quotients))
        rows = [pa.array(quotients[limits[:-1]]), packed_rows(entries, limits), packed_rows(counts.astype("<u4").view(np.uint8).reshape(-1, 4), limits)]
        return pa.record_batch(rows, ["quotient", "remainders", "counts"])

    def read(self, quotient: int, remainders: bytes) -> list[np.ndarray]:
        entries = np.frombuffer(remainders, np.uint8).reshape(-1, self.first_bytes + 8 * (self.packing.width - 1))
        first = np.zeros((len(entries), 8), np.uint8)
        first[:, : self.first_bytes] = entries[:, : self.first_bytes]
        first = first.view("<u8")[:, 0]
        if self.quotient_bits:
            shift = np.uint64(64 - self.quotient_bits)
            first = (first & ((np.uint64(1) << shift) - np.uint64(1))) | (np.uint64(quotient) << shift)
        others = np.ascontiguousarray(entries[:, self.first_bytes :]).view("<u8") if self.packing.width > 1 else np.zeros((0, 0))
        return [first, *others.T]


def packed_rows(entries: np.ndarray, limits: np.ndarray) -> pa.Array:
    """Rows of bytes, each holding the entries between two limits."""
    offsets = (limits * entries.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(limits) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(entries))])


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row, which lists the values."""
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)


def encoded(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Texts in blocks of one language: the block's different words, how often
    each occurs, and all texts as positions in that list, -1 between pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, size=BLOCK_BYTES):
            langs = block.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                texts = block.column("text").filter(pa.array(langs.indices.to_numpy() == i)).cast(pa.binary()).to_pylist()
                words = b"\n".join(texts).translate(PLAIN).replace(BREAK, b" . ").split()
                coded = pa.array([BREAK, *words], pa.binary()).dictionary_encode()  # BREAK is number 0
                places = coded.indices.to_numpy()[1:].astype(np.int32) - 1
                counts = np.bincount(places[places >= 0], minlength=len(coded.dictionary) - 1)
                yield pa.record_batch(
                    [pa.array([lang]), one_list(coded.dictionary[1:].cast(pa.string())), one_list(pa.array(counts, pa.int64())), pa.array([places.tobytes()])],
                    ["lang", "words", "counts", "places"],
                )

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    blocks = rows.mapInArrow(encode, "lang string, words array<string>, counts array<long>, places binary")
    # Written once, so that block numbers stay as they are.
    return blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def frequent_words(blocks: DataFrame, frequent: int) -> DataFrame:
    """``block, place, lang, word, a, id`` of all listed words that occur at
    least ``frequent`` times in their language. The ids are small: every task
    numbers its own words, and the numbers of all tasks interleave."""
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    listed = listed.select("block", "place", "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("a"))
    # One shuffle both sums the counts and takes the sum back to every block.
    total = F.sum("a").over(Window.partitionBy("lang", "word"))
    often = listed.withColumn("a", total).where(F.col("a") >= frequent).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = often.agg(F.max("part") + 1).first()[0] or 1
    nth = F.dense_rank().over(Window.partitionBy("part").orderBy("lang", "word"))
    return often.withColumn("id", nth.cast("long") * parts + F.col("part")).drop("part")


def frequent_runs(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """``ids`` of each block: its texts as numbers of frequent words, with one 0
    wherever other words or signs stand between them."""
    known = words.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                places = np.frombuffer(batch.column("places")[i].as_py(), np.int32)
                known = batch.column("known")[i].values
                ids = np.zeros(max(places.max() + 2, 1), np.int64)  # the last one for -1
                ids[known.field("place").to_numpy()] = known.field("id").to_numpy()
                found = ids[places]
                found = found[np.append(True, (found[1:] != 0) | (found[:-1] != 0))]
                yield pa.record_batch([pa.array([found.tobytes()])], ["ids"])

    return blocks.select("block", "places").join(known, "block").select("places", "known").mapInArrow(translate, "ids binary").checkpoint()


def marks(phrases: DataFrame) -> np.ndarray:
    """One bit for every ``mark`` that a phrase has: 2**MARK_BITS bits, however many phrases."""
    at = F.col("mark") + 1
    found = phrases.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    part_bytes = 4096
    bits = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for row in found:
        bits[(row["part"] - 1) * part_bytes : row["part"] * part_bytes] = np.frombuffer(row["bits"], np.uint8)
    return bits


def mark(columns: list[np.ndarray]) -> np.ndarray:
    return (columns[0] >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def count_phrases(runs: DataFrame, size: int, bits: int, occurrences: int, frequent: int, shorter: np.ndarray | None) -> DataFrame:
    """``ids, a, mark`` of all phrases of ``size`` words that occur at least ``frequent`` times."""
    packing = Packing(size, bits)
    filters = Filters(packing, max(0, (occurrences // FILTER_SIZE).bit_length()))
    known = runs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("ids"):
                words = np.frombuffer(row.as_py(), np.int64)
                inside = words != 0
                whole = inside[: len(words) - 1] & inside[1:]
                for i in range(2, size):  # runs of i + 1 words
                    whole = whole[: len(words) - i] & inside[i:]
                starts = np.flatnonzero(whole)
                if known.value is not None and len(starts):
                    part = np.unique(np.concatenate([starts, starts + 1]))
                    place = mark(Packing(size - 1, bits).pack(words, part))
                    often = np.zeros(len(words), bool)
                    often[part] = (known.value[place >> 3] >> (place & 7)) & 1
                    starts = starts[often[starts] & often[starts + 1]]
                if len(starts):
                    yield filters.split(*summed(packing.pack(words, starts), np.ones(len(starts), np.int64)))

    return (
        runs.mapInArrow(count, "quotient long, remainders binary, counts binary")
        .groupBy("quotient")
        .applyInArrow(merger(filters, frequent), "ids array<long>, a long, mark long")
        .checkpoint()
    )


def merger(filters: Filters, frequent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, counts = None, np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64).to_pylist()
                more = [filters.read(r["quotient"], r["remainders"]) for r in rows] + ([columns] if columns else [])
                counts = np.concatenate([np.frombuffer(r["counts"], "<u4") for r in rows] + [counts])
                columns, counts = summed([np.concatenate(c) for c in zip(*more)], counts)
        often = counts >= frequent
        columns = [c[often] for c in columns]
        ids = filters.packing.unpack(columns)
        lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * ids.shape[1], pa.array(ids.ravel()))
        yield pa.record_batch([lists, pa.array(counts[often]), pa.array(mark(columns))], ["ids", "a", "mark"])

    return merge


def collocations(
    docs: DataFrame, frequent: int = FREQUENT, longest: int = LONGEST, top: int = TOP, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their two
    parts meet than by chance.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and into words at
    spaces and tabs; A-Z count as a-z. Phrases of 2 to ``longest`` words within
    pieces count if they occur ``frequent`` times or more (a). Cut into two
    parts that occur l and r times, a phrase scores floor(1000 * a * n / (l * r))
    with n words in all; its weakest cut counts. Phrases that only occur inside
    one longer phrase are left out. Ties go to the more frequent phrase, then to
    the first in alphabetical order. A null language is ``und``; null and empty
    texts have no words; repeated rows each count. Without frequent phrases
    there are no rows.

    Returns lang, rank, phrase, a, l, r, n, score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = encoded(docs, text_col, lang_col)
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    listed = frequent_words(blocks, frequent)
    words = listed.groupBy("lang", "word").agg(F.max("a").alias("a"), F.max("id").alias("id")).join(totals, "lang").checkpoint()
    last, occurrences = words.agg(F.max("id"), F.sum("a")).first()
    runs, shorter, found = frequent_runs(blocks, listed), None, []
    for size in range(2, longest + 1):
        found.append(count_phrases(runs, size, max(int(last or 0).bit_length(), 1), occurrences or 0, frequent, shorter))
        shorter = marks(found[-1])
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return ranked(phrases.select("ids", "a"), words, top)


def ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """Scores phrases of word numbers and names the best of each language."""
    size = F.size("ids")
    # A phrase is left out if one with a word more on either side is as frequent.
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", F.lit(1), size - 1), F.slice("ids", F.lit(2), size - 1))).alias("ids"), "a")
    kept = phrases.join(inner, ["ids", "a"], "left_anti")
    parts = phrases.select("ids", "a", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("long").alias("n")).unionByName(
        words.select(F.array("id").alias("ids"), "a", "lang", "n")
    )
    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, size - F.col("k"))})
    both = cuts.join(parts.select(F.col("ids").alias("left"), F.col("a").alias("l"), "lang", "n"), "left").join(
        parts.select(F.col("ids").alias("right"), F.col("a").alias("r")), "right"
    )
    # At most one row for each place to cut; only the first names the language.
    cut = both.groupBy("ids", "a").agg(F.max("lang").alias("lang"), F.max("n").alias("n"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    cut = cut.select("*", F.explode("cuts").alias("cut")).select("ids", "a", "lang", "n", "cut.*")
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = cut.withColumn("score", score).groupBy("ids", "a", "lang", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "lang", "n", "cut.*")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = weakest.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top).drop("rank")
    spelled = (
        best.select("*", F.posexplode("ids").alias("at", "id"))
        .join(words.select("id", "word"), "id")
        .groupBy("ids", "lang", "a", "l", "r", "n", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .withColumn("phrase", F.array_join(F.col("words.word"), " "))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
