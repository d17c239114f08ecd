"""Benchmark decontamination by suffix arrays.

The benchmark is a stated query set: it goes to the tasks in blocks of bounded
size. A task orders the suffixes of its own texts' words and finds every
benchmark window in them by binary search, which gives all verbatim
occurrences with their places. Runs of occurrences are the longest matches.
Suffixes that begin with a word no benchmark item has can't match and are left
out of the array. A text with more words than an array may hold is ordered in
pieces, by where its windows begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text, row_blocks, text_bytes
from lotlens.llm.suffixes import LIMIT, search, suffix_array
from lotlens.llm.words import ALPHANUMERIC, word_hashes
from lotlens.sources.tables import read_table

WINDOW = 10
#: Benchmark text in one block, in bytes.
TEST_BYTES = 8 << 20


@dataclass
class Tests:
    """One block of a benchmark: items, their words as ranks in ``vocabulary``
    (from 1), and where windows start, by window length."""

    names: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    starts: dict[int, np.ndarray]


def test_block(names: list[str], texts: list[str], window: int) -> Tests:
    raw, ends = text_bytes(pa.array(texts, pa.large_string()))
    hashes, firsts = word_hashes(raw, ends, ALPHANUMERIC)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    sizes = np.diff(firsts)
    lengths = np.minimum(sizes, window)
    starts = {int(w): np.concatenate([np.arange(f, f + n - w + 1) for f, n in zip(firsts[:-1][lengths == w], sizes[lengths == w])]) for w in np.unique(lengths) if w}
    return Tests(names, vocabulary, words + 1, np.repeat(np.arange(len(names)), sizes), starts)


def test_blocks(tests: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[Tests]:
    """The items in bounded blocks, read one after the other; null texts have no words."""
    names, texts, size = [], [], 0
    for name, text in tests.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))).toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text)
        if size >= TEST_BYTES:
            yield test_block(names, texts, window)
            names, texts, size = [], [], 0
    if names:
        yield test_block(names, texts, window)


def occurrences(hashes: np.ndarray, firsts: np.ndarray, tests: Tests) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word places in the texts and in the tests where equal windows start, and their length."""
    if not len(hashes) or not len(tests.vocabulary):
        return
    rank = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    words = np.where(tests.vocabulary[rank] == hashes, rank + 1, 0)
    # How many known words follow, up to the text's end.
    place = np.arange(len(words))
    unknown = np.append(np.flatnonzero(words == 0), len(words))
    room = np.minimum(unknown[np.searchsorted(unknown, place)], np.repeat(firsts[1:], np.diff(firsts))) - place
    for length, starts in tests.starts.items():
        begins = np.flatnonzero(room >= length)
        step = LIMIT - 2 * length  # so that the array has room for the last window and the padding
        found = [
            windows_in(words, begin, tests.words[starts[:, None] + np.arange(length)])
            for begin in np.split(begins, np.searchsorted(begins, np.arange(step, len(words), step)))
            if len(begin)
        ]
        if found:
            places, which = map(np.concatenate, zip(*found))
            yield places, starts[which], length


def windows_in(words: np.ndarray, begin: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``words`` each window occurs, of the places in ``begin``, and which one it is."""
    length = windows.shape[1]
    # The words that the suffixes reach, end to end.
    reach = np.zeros(begin[-1] - begin[0] + length + 1, np.int64)
    reach[begin - begin[0]] += 1
    reach[begin - begin[0] + length] -= 1
    kept = begin[0] + np.flatnonzero(np.cumsum(reach[:-1]))
    symbols = np.append(words[kept], np.zeros(length, np.int64))
    order, _ = suffix_array(symbols, length)
    order = order[np.isin(order, np.searchsorted(kept, begin))]
    low, high = search(symbols, order, windows)
    times = high - low
    places = order[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    return kept[places], np.repeat(np.arange(len(windows)), times)


MATCH = "struct<item:string,words:int,text_word:int,item_word:int>"
MATCH_TYPE = pa.struct([("item", pa.string()), ("words", pa.int32()), ("text_word", pa.int32()), ("item_word", pa.int32())])


def match_texts(texts: pa.Array, blocks: Iterator[Tests]) -> tuple[np.ndarray, np.ndarray, list[set[str]], list[dict | None]]:
    """For each text: its words, those inside a benchmark window, the items
    found, and the longest match (of equal ones, the first in the text)."""
    hashes, firsts = word_hashes(*text_bytes(texts), ALPHANUMERIC)
    edges = np.zeros(len(hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    longest: list[dict | None] = [None] * len(texts)
    for tests in blocks:
        for places, tested, length in occurrences(hashes, firsts, tests):
            np.add.at(edges, places, 1)
            np.add.at(edges, places + length, -1)
            text = np.searchsorted(firsts, places, side="right") - 1
            # Windows that follow each other in both are one match.
            turn = np.lexsort((places, places - tested, tests.item[tested], text))
            key = np.stack([text[turn], tests.item[tested][turn], (places - tested)[turn], places[turn] - np.arange(len(turn))])
            heads = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))[: len(turn)]
            for head, size in zip(heads, np.diff(np.append(heads, len(turn)))):
                row, at, item = int(text[turn[head]]), places[turn[head]], tests.names[tests.item[tested[turn[head]]]]
                items[row].add(item)
                words, at = int(size) + length - 1, int(at - firsts[row])
                if longest[row] is None or (-words, at) < (-longest[row]["words"], longest[row]["text_word"]):
                    first = np.searchsorted(tests.item, tests.item[tested[turn[head]]])
                    longest[row] = {"item": item, "words": words, "text_word": at, "item_word": int(tested[turn[head]] - first)}
    hit = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
    return np.diff(firsts), np.diff(hit[firsts]), items, longest


def benchmark_matches(docs: DataFrame, tests: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Verbatim benchmark text in every row: doc_id, n_words, n_hit (words
    inside an occurrence of a window), items and longest.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter one. Null and empty texts and items have no words and match
    nothing; repeated rows give repeated results.
    """
    rows = id_and_text(docs, id_col, text_col)
    blocks = [docs.sparkSession.sparkContext.broadcast(block) for block in test_blocks(tests, window, item_col, item_text)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            words, hits, items, longest = match_texts(block.column("text"), (b.value for b in blocks))
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "n_words": words.astype(np.int64), "n_hit": hits.astype(np.int64),
                "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())), "longest": pa.array(longest, MATCH_TYPE),
            })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_hit long, items array<string>, longest {MATCH}")


def decontaminate(docs: DataFrame, tests: DataFrame, window: int = WINDOW, text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark window."""
    blocks = [docs.sparkSession.sparkContext.broadcast(block) for block in test_blocks(tests, window, item_col, item_text)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, text_col):
            _, hits, _, _ = match_texts(block.column(text_col), (b.value for b in blocks))
            yield block.filter(pa.array(hits == 0))

    return docs.mapInArrow(keep, docs.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document: word counts and the items found."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
    )
