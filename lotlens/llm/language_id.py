"""Language identification by the rank order of letter n-grams.

Each language has a profile: its most frequent runs of one to three letters, in
order. A document's own most frequent runs are looked up in every profile, and
the language whose profile has them in the most similar order is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text, remainder, row_blocks
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

PROFILE = 400
#: Profiles that tasks hold at a time; further languages take further passes.
LANGUAGES = 1000
#: Few enough for count_runs to number every run of every text in 63 bits.
BLOCK_ROWS = 2000
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2


def count_runs(groups: np.ndarray, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """How often each letter run occurs in each group of texts: the runs, with
    ``_`` for the edge of a word, then group, number of the run and count,
    ordered by group."""
    lowered = [(text or "").lower() for text in texts.to_pylist()]
    signs = np.frombuffer("".join("\0" + text for text in lowered).encode("utf-32-le"), np.uint32)
    group = np.repeat(groups, [len(text) + 1 for text in lowered])
    number = np.zeros(0x110000, np.int64)
    number[signs] = 1
    letters = [i for i in np.flatnonzero(number).tolist() if chr(i).isalpha()]
    number[:] = 0
    number[letters] = np.arange(1, len(letters) + 1)
    here = number[signs]  # 0 for anything but letters
    before, after = np.append(0, here[:-1]), np.append(here[1:], 0)
    inside, edge = here > 0, (here > 0) | (after > 0)
    # Numbers for runs of one, two and three signs, one range after the other.
    base = len(letters) + 1
    pairs, triples = base, base + base**2
    every = triples + base**3
    keys = np.concatenate([
        group[inside] * every + here[inside],
        group[edge] * every + pairs + (here * base + after)[edge],
        group[inside] * every + triples + ((before * base + here) * base + after)[inside],
    ])
    keys.sort()
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    group, run = np.divmod(keys[firsts], every)
    found, run = np.unique(run, return_inverse=True)
    sign = ["_", *map(chr, letters)]
    one = [sign[r] for r in found[found < pairs]]
    two = [sign[r // base] + sign[r % base] for r in found[(found >= pairs) & (found < triples)] - pairs]
    three = [sign[r // base**2] + sign[r // base % base] + sign[r % base] for r in found[found >= triples] - triples]
    return one + two + three, group, run, np.diff(np.append(firsts, len(keys)))


def profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, run, rank``: the PROFILE most frequent letter runs of every
    language from rank 0, equally frequent ones in alphabetical order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, rows=BLOCK_ROWS):
            langs = block.column("lang").dictionary_encode()
            runs, lang, run, counts = count_runs(langs.indices.to_numpy(), block.column("text"))
            names = pa.array(runs, pa.string())
            yield pa.record_batch([langs.dictionary.take(pa.array(lang)), names.take(pa.array(run)), pa.array(counts)], ["lang", "run", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang IS NOT NULL")
    counted = rows.mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run")) - 1
    return counted.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("lang", "run", "rank")


@dataclass
class Profiles:
    """The ranks of some languages, ready for comparison."""

    langs: list[str]
    runs: dict[str, int]
    ranks: np.ndarray  # one row for each run and a last one for all others; PROFILE where a language lacks it

    @staticmethod
    def of(rows: list[tuple[str, str, int]]) -> Profiles:
        langs = sorted({lang for lang, _, _ in rows})
        runs = {run: i for i, run in enumerate(sorted({run for _, run, _ in rows}))}
        ranks = np.full((len(runs) + 1, len(langs)), PROFILE)
        place = {lang: i for i, lang in enumerate(langs)}
        for lang, run, rank in rows:
            ranks[runs[run], place[lang]] = rank
        return Profiles(langs, runs, ranks)

    def distances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the mean number of places by which its runs are out of
        place in each profile, and whether it has any letter."""
        names, text, run, counts = count_runs(np.arange(len(texts)), texts)
        total, used = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        if names:
            by_name = np.argsort(names)
            alphabetical = np.empty(len(names), np.int64)
            alphabetical[by_name] = np.arange(len(names))
            # One number to sort by text, then falling count, then alphabet.
            most = int(counts.max())
            order = np.sort((text * (most + 1) + most - counts) * len(names) + alphabetical[run])
            text, run = order // len(names) // (most + 1), by_name[order % len(names)]
            starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            rank = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
            text, run, rank = text[rank < PROFILE], run[rank < PROFILE], rank[rank < PROFILE]
            known = np.array([self.runs.get(name, -1) for name in names])[run]
            theirs = self.ranks[known]
            apart = np.where(theirs == PROFILE, PROFILE, np.abs(theirs - rank[:, None]))
            firsts = np.flatnonzero(np.append(True, np.diff(text) != 0))
            total[text[firsts]] = np.add.reduceat(apart, firsts)
            used = np.bincount(text, minlength=len(texts))
        return total / np.maximum(used, 1)[:, None], used > 0


def identify_languages(docs: DataFrame, learned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, by the given :func:`profiles`.

    The score is 1 - nearest / second nearest distance: 0 when two languages fit
    equally well (the first in alphabetical order is given), 1 for a perfect fit.
    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts when no language was learned. Repeated rows are each answered.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    learned = learned.checkpoint()
    rows = id_and_text(docs, id_col, text_col).select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(float(PROFILE)).alias("nearest"), F.lit(float(PROFILE)).alias("second"))
    after = ""
    while names := [r["lang"] for r in learned.where(F.col("lang") >= after).select("lang").distinct().orderBy("lang").limit(LANGUAGES).collect()]:
        some = learned.where(F.col("lang").between(names[0], names[-1])).collect()  # at most LANGUAGES * PROFILE short rows
        rows = rows.mapInArrow(comparer(Profiles.of([tuple(r) for r in some])), rows.schema)
        if len(names) < LANGUAGES:
            break
        rows, after = rows.checkpoint(), names[-1] + "\0"
    score = F.when(F.col("second") > 0, 1 - F.col("nearest") / F.col("second")).otherwise(0.0)
    return rows.select("doc_id", "lang_pred", score.alias("score"))


def comparer(known: Profiles):
    """Puts the nearest of these languages in place where it is nearer than those before."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, rows=BLOCK_ROWS):
            distance, lettered = known.distances(block.column("text"))
            here = distance.argmin(axis=1)
            row = np.arange(len(here))
            # The nearest two of those before and these.
            before, second = block.column("nearest").to_numpy(), block.column("second").to_numpy()
            near = distance[row, here]
            distance[row, here] = np.inf
            new = lettered & ((near < before) | (np.array(block.column("lang_pred").to_pylist()) == UNKNOWN))
            next_near = np.where(new, np.minimum(distance.min(axis=1), before), np.minimum(near, second))
            pred = pa.array(np.where(new, np.array(known.langs)[here], block.column("lang_pred").to_pylist()), pa.string())
            yield pa.record_batch(
                [block.column("doc_id"), block.column("text"), pred, pa.array(np.where(new, near, before)), pa.array(np.where(lettered, next_near, second))],
                block.schema.names,
            )

    return compare


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), FOLDS) == HELD_OUT
    found = identify_languages(docs, profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
