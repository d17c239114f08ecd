"""A hashed maximum-entropy language model, trained and applied by Spark.

The probability of a word is that of its group given the words before it, times
that of the word within its group. Groups are the leaves of a binary tree, found
by a word's last letter and its hash. Each turn of the way to a leaf is decided
by a maximum-entropy model whose features are real words: the one before, the
one before that (a skip) and both together. Their weights lie in a hash table
that grows with the corpus, up to a fixed size. Generalized iterative scaling
fits them: tasks count how often each feature comes with a turn and how often the
model expects it, Spark sums both by feature, and the weights take up the
difference. The turns themselves stay the same and are counted once. Within
groups, word counts decide.

Counts cover the whole corpus. The frequent words' counts are sent to every
task; their number has a fixed bound. The rest are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import remainder, row_blocks, text_bytes
from lotlens.llm.words import UNSPACED, factors, mixed, word_hashes
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

#: Documents whose id leaves this remainder are never learned from.
FOLDS, HELD_OUT = 10, 0
#: Words whose counts are sent to the tasks, at most.
FREQUENT = 500_000
#: Tokens that a task holds before it passes on their counts.
HELD_TOKENS = 16_000_000
#: Turns on the way to a group; the first four follow from the word's last letter.
TURNS = 12
GROUPS = 1 << TURNS
#: Least and most bits of a place in the table of weights, and tokens for each place between
#: them. Counting in a table four times as large takes over three times as long.
LEAST_BITS, MOST_BITS, TOKENS_A_PLACE = 18, 20, 64
#: Places whose sums travel as one row.
PART = 1 << 12
#: Tokens for each place that a task counts before it passes on its whole table, where
#: that leaves a task for every core.
TOKENS_PASSED_ON = 8
UPDATES = 2
PRIOR = 4.0  # how many expected turns each feature is given beside those it has
END = np.uint64(0)
ADDED = 0.1  # to every count
#: Text bytes that are scored at a time: their arrays fit a core's cache.
SCORED_BYTES = 1 << 19


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text and one end, and where each text starts."""
    words, firsts = word_hashes(*text_bytes(texts), UNSPACED, tail=True)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def word_counts(rows: DataFrame) -> DataFrame:
    """word and n over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            words, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"word": words.view(np.int64), "n": times})

        for block in row_blocks(batches):
            held.append(tokens(block.column("text"))[0])
            if sum(map(len, held)) > HELD_TOKENS:
                yield report()
                held.clear()
        if held:
            yield report()

    return rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    words: np.ndarray  # frequent words in order, and their counts
    counts: np.ndarray
    size: np.ndarray  # log10 of each group's smoothed total
    turns: np.ndarray  # log odds of each turn by word counts alone
    weights: np.ndarray  # of the hashed features

    def walk(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each turn: its features' places in the table, whether each word
        takes it to the right, and the log odds of that."""
        features, groups = contexts(words, firsts), group_of(words)
        shift = np.uint64(64 - (len(self.weights) - 1).bit_length())
        fitted = self.weights.any()
        for turn in range(TURNS):
            node = (1 << turn) + (groups >> (TURNS - turn))
            places = ((features ^ factors(GROUPS)[node]) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)
            odds = self.turns[node]
            if fitted:
                odds += self.weights[places].sum(axis=0)
            yield places, (groups >> (TURNS - 1 - turn) & 1).astype(bool), odds

    def log_groups(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """log10 probability of each word's group after the words before it."""
        total = np.zeros(len(words))
        for _, right, odds in self.walk(words, firsts):
            total -= np.log(1 + np.exp(np.where(right, -odds, odds)))
        return total / np.log(10)


def group_of(words: np.ndarray) -> np.ndarray:
    return ((words & np.uint64(15)) << np.uint64(TURNS - 4) | words >> np.uint64(68 - TURNS)).astype(np.int64)


def contexts(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The hashed features of each token: the word before it, the one before
    that, and both. Ends stand before a text."""
    before = np.append(END, words[:-1])
    before[firsts[:-1]] = END
    skipped = np.append(END, before[:-1])
    skipped[firsts[:-1]] = END
    a, b, c, d = factors(4, 3)
    return np.stack([mixed(before * a + np.uint64(1)), mixed(skipped * b + np.uint64(2)), mixed(before * c + skipped * d + np.uint64(3))])


def log_odds(totals: np.ndarray) -> np.ndarray:
    """Of each turn to the right, from the totals of all groups."""
    odds = np.zeros(len(totals))
    while len(totals) > 1:
        left, right = totals[::2], totals[1::2]
        odds[len(left) : 2 * len(left)] = np.log(right / left)
        totals = left + right
    return odds


def turn_sums(rows: DataFrame, model: Broadcast[Model], count_turns: bool) -> DataFrame:
    """Each task's sums for every part of the table: the turns to the left and to
    the right (null unless asked for), and those expected to the right."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.value.weights)
        turns, expected = np.zeros(2 * size if count_turns else 0, np.float32), np.zeros(size, np.float32)
        for block in row_blocks(batches):
            for places, right, odds in model.value.walk(*tokens(block.column("text"))):
                expected += np.bincount(places.ravel(), np.tile(1 / (1 + np.exp(-odds)), len(places)), size)
                if count_turns:
                    turns += np.bincount((2 * places + right).ravel(), minlength=2 * size)
        for part in range(0, size, PART):
            if expected[part : part + PART].any():
                yield pa.record_batch({
                    "part": [part],
                    "turns": pa.array([turns[2 * part : 2 * (part + PART)].tobytes() if count_turns else None], pa.binary()),
                    "expected": pa.array([expected[part : part + PART].tobytes()], pa.binary()),
                })

    return rows.mapInArrow(count, "part long, turns binary, expected binary")


def updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the weights of each part, given all its sums; also its turns."""
    parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            sums = parts.setdefault(row["part"], (np.zeros(2 * PART), np.zeros(PART)))
            for total, added in zip(sums, (row["turns"], row["expected"])):
                if added is not None:
                    total += np.frombuffer(added, np.float32)
    for part, (turns, expected) in parts.items():
        left, right = turns[::2], turns[1::2]
        n = left + right
        share = np.clip(expected / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        step = np.log((right + PRIOR * share) / (left + PRIOR * (1 - share))) - np.log(share / (1 - share))
        # Three features are at work in each turn, and each takes up a third.
        step = np.where(n > 0, step / 3, 0).astype(np.float32)
        yield pa.record_batch({"part": [part], "turns": pa.array([turns.astype(np.float32).tobytes()], pa.binary()), "step": pa.array([step.tobytes()], pa.binary())})


def fit_weights(rows: DataFrame, model: Model, n_all: int) -> None:
    """Fit the model's weights to all texts, which have ``n_all`` tokens."""
    context = rows.sparkSession.sparkContext
    rows = rows.coalesce(max(context.defaultParallelism, n_all // (TOKENS_PASSED_ON * len(model.weights))))
    turns = None
    for _ in range(UPDATES):
        sent = context.broadcast(model)
        sums = turn_sums(rows, sent, count_turns=turns is None)
        if turns is not None:
            sums = sums.unionByName(turns, allowMissingColumns=True)
        found = sums.repartition("part").mapInArrow(updates, "part long, turns binary, step binary").checkpoint()
        weights = model.weights.copy()
        for r in found.select("part", "step").collect():
            weights[r["part"] : r["part"] + PART] += np.frombuffer(r["step"], np.float32)
        model.weights = weights
        turns = found.select("part", "turns")
        sent.destroy()


def fit(rows: DataFrame, counts: DataFrame, n_all: int) -> Model:
    """The model over training rows, given their word counts and the number of tokens."""
    # How many words have counts from each power of two: at most 64 rows.
    powers = {int(r["power"]): r["words"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("words")).collect()}
    least = max(powers, default=0) + 1
    while least > 0 and sum(n for p, n in powers.items() if p >= least - 1) <= FREQUENT:
        least -= 1
    found = counts.where(F.col("n") >= 1 << least).toArrow()
    words, times = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, GROUPS), np.int64)
        for batch in batches:
            groups = group_of(batch.column("word").to_numpy().view(np.uint64))
            totals[0] += np.bincount(groups, minlength=GROUPS)
            totals[1] += np.bincount(groups, weights=batch.column("n").to_numpy(), minlength=GROUPS).astype(np.int64)
        yield pa.record_batch({"group": np.arange(GROUPS), "words": totals[0], "n": totals[1]})

    totals = np.full(GROUPS, ADDED)
    for r in counts.mapInArrow(grouped, "group long, words long, n long").groupBy("group").agg(F.sum("words"), F.sum("n")).collect():
        totals[r[0]] += r[2] + ADDED * r[1]
    bits = min(max((n_all // TOKENS_A_PLACE).bit_length(), LEAST_BITS), MOST_BITS)
    model = Model(words[order], times[order], np.log10(totals), log_odds(totals), np.zeros(1 << bits, np.float32))
    fit_weights(rows, model, n_all)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every row's whole text, learned from the rows that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    met in training), train_tokens, base_score (by word counts alone) and score
    (by the model). Null and empty texts are an end only; repeated rows are
    learned from and scored each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), (remainder(F.col(id_col), FOLDS) == HELD_OUT).alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = word_counts(training).checkpoint()
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = docs.sparkSession.sparkContext.broadcast(fit(training, counts, n_all))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for block in row_blocks(batches, size=SCORED_BYTES):
            words, firsts = tokens(block.column("text"))
            order, found = np.argsort(words), np.empty(len(words), np.int64)
            # Words in order are found faster: each search starts near the last.
            found[order] = np.minimum(np.searchsorted(m.words, words[order]), max(len(m.words) - 1, 0))
            frequent = m.words[found] == words if len(m.words) else np.zeros(len(words), bool)
            known = np.zeros(len(words))
            known[frequent] = np.log10(m.counts[found[frequent]] + ADDED)
            within = m.log_groups(words, firsts) - m.size[group_of(words)]
            rare = np.append(0, np.cumsum(~frequent))[firsts]
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "held_out": block.column("held_out"), "n_tokens": np.diff(firsts),
                "n_frequent": np.add.reduceat(frequent.astype(np.int64), firsts[:-1]),
                "counted": np.add.reduceat(known, firsts[:-1]), "classed": np.add.reduceat(within, firsts[:-1]),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~frequent].view(np.int64))),
            })

    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_frequent long, counted double, classed double, rare array<long>"
    own = ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "counted", "classed"]
    log_count = F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    return (
        rows.mapInArrow(score, schema)
        .withColumn("row", F.monotonically_increasing_id())
        .select(*own, F.explode_outer("rare").alias("rare"))
        # Rows without a rare word get a key that spreads them.
        .withColumn("word", F.coalesce("rare", F.xxhash64("row")))
        .join(counts, "word", "left")
        .groupBy(*own)
        .agg(
            F.count(F.when(F.col("rare").isNotNull(), F.col("n"))).alias("n_rare"),
            F.coalesce(F.sum(F.when(F.col("rare").isNotNull(), log_count)), F.lit(0.0)).alias("rare_counted"),
        )
        .select(
            "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.col("n_rare")).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
            (F.col("counted") + F.col("rare_counted") - F.col("n_tokens") * float(np.log10(n_all + ADDED * (n_words + 1)))).alias("base_score"),
            (F.col("counted") + F.col("rare_counted") + F.col("classed")).alias("score"),
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_table(spark, data_dir, "documents"))
