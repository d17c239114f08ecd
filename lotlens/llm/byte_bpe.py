"""Byte-level BPE encoding and decoding with a given rank file.

A task splits its texts into pieces with array operations and looks each piece
up among those it has met. The distinct new ones go to DuckDB: rows of
(word, position, token) join the merge table, every step contracts each word's
leftmost pair of the lowest rank, and the recursion ends when no word has a
pair left. Decoding joins token rows to the vocabulary and puts them together
in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lotlens.llm.blocks import id_and_text, row_blocks, text_bytes
from lotlens.sources.tables import read_table

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Pieces that a task keeps with their ids before it starts afresh.
KNOWN_PIECES = 250_000
#: Bytes of texts that are split at once: their pieces take some 30 times as much.
SPLIT_BYTES = 1 << 20
#: Bytes of pieces and tokens that one DuckDB query gets: its joins and sorts hold many times as much.
CONTRACTED_BYTES, DECODED_TOKENS = 100_000, 200_000
#: Longer pieces are contracted with a heap: a step for each merge over all of its rows would take quadratic time.
LONG_PIECE = 64

CONTRACT = """
with recursive state(word, place, next_place, token, next_token, live) as (
  select word, place, next_place, token, next_token, true from start
  union all (
    with best as (
      select word, min((rank::bigint << 32) | (place << 16) | next_place) as pair
      from state join merges on merges.pair = (token::bigint << 32) | next_token
      where live group by word
    ), chosen as (
      select word, (pair >> 32)::int as rank, s.place, s.next_place, t.next_place as new_next_place, t.next_token as new_next_token
      from best join state s using (word) join state t using (word)
      where s.place = (pair >> 16) & 65535 and t.place = pair & 65535
    )
    select s.word, s.place,
      case when s.place = c.place then new_next_place else s.next_place end,
      case when s.place = c.place then rank else token end,
      case when s.place = c.place then new_next_token when s.next_place = c.place then rank else next_token end,
      c.word is not null
    from state s left join chosen c using (word)
    where live and (c.word is null or s.place <> c.next_place)
  )
)
select word, list(token order by place) as tokens from state where not live group by word
"""
# Each token's bytes are held as the characters of the same numbers.
DECODE = "select row, string_agg(piece, '' order by place) as text from tokens join vocabulary using (token) group by row"


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    patterns = [(SPACE, regex.compile(r"\p{White_Space}+")), (LETTER, regex.compile(r"\p{L}+")), (NUMBER, regex.compile(r"\p{N}+"))]
    for low in range(0, len(kinds), 2048):
        part = "".join(map(chr, range(low, low + 2048)))
        for kind, pattern in patterns:
            for run in pattern.finditer(part):
                kinds[low + run.start() : low + run.end()] = kind
    return kinds


def piece_starts(texts: str, firsts: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character of texts set end to end.

    Pieces are runs of letters, of numbers or of other signs, each with one
    space before it; the rest of white space; and the English endings 's 't 're
    've 'm 'll 'd. ``firsts`` are the positions at which texts start.
    """
    code = np.frombuffer(texts.encode("utf-32-le"), np.uint32)
    kind = character_kinds()[code]
    edge = np.zeros(len(code) + 3, bool)  # the first character of a text
    edge[firsts] = True
    starts = edge[: len(code)].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(starts[1:] & ~edge[1 : len(code)] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[code[after_space - 1] == 32]] = False
    quote = np.flatnonzero(starts & (code == 39))
    c, d = (np.where(quote + k < len(code), code[np.minimum(quote + k, len(code) - 1)], 0) for k in (1, 2))
    c, d = np.where(edge[quote + 1], 0, c), np.where(edge[quote + 1] | edge[quote + 2], 0, d)
    one = np.isin(c, [ord(x) for x in "stmd"])
    two = ((c == ord("r")) | (c == ord("v"))) & (d == ord("e")) | (c == ord("l")) & (d == ord("l"))
    starts[quote[one | two] + 1] = False
    ends = np.concatenate([quote[one] + 2, quote[two] + 3])
    starts[ends[ends < len(code)]] = True
    return starts


class Coder:
    """Encoder and decoder for one rank file, with a private DuckDB."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        merges = np.fromiter((
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ), [("pair", np.int64), ("rank", np.int32)])
        self.known = {token: np.uint32(rank).tobytes() for token, rank in self.ranks.items()}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        self.load("merges", pair=merges["pair"].copy(), rank=merges["rank"].copy())
        self.load("vocabulary", token=np.array([*self.ranks.values()], np.int32), piece=pa.array([t.decode("latin-1") for t in self.ranks]))

    def __enter__(self) -> Coder:
        return self

    def __exit__(self, *error: object) -> None:
        self.db.close()
        self.known.clear()

    def load(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as from given")
        self.db.unregister("given")

    def learn(self, pieces: set[bytes]) -> None:
        """Contract pieces that were not met before."""
        for piece in [p for p in pieces if len(p) > LONG_PIECE]:
            pieces.remove(piece)
            self.known[piece] = self.contract_long(piece)
        words = list(pieces)
        lots = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // CONTRACTED_BYTES
        for lot in np.split(np.arange(len(words)), np.flatnonzero(np.diff(lots)) + 1):
            if len(lot):
                self.contract(words[lot[0] : lot[-1] + 1])

    def contract(self, words: list[bytes]) -> None:
        """Contract all words, one merge of each at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.byte[np.frombuffer(b"".join(words), np.uint8)]
        at = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        following = np.append(tokens[1:], -1).astype(np.int32)
        following[np.cumsum(sizes) - 1] = -1
        self.load("start", word=np.repeat(np.arange(len(words)), sizes), place=at, next_place=at + 1, token=tokens, next_token=following)
        found = self.db.sql(CONTRACT).to_arrow_table()
        lists = found["tokens"].combine_chunks()
        flat, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        for word, start, stop in zip(found["word"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
            self.known[words[word]] = flat[start:stop].tobytes()

    def contract_long(self, piece: bytes) -> bytes:
        """The same contraction of one long piece, in n log n steps."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue: list[tuple[int, int, bytes]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts) and (rank := self.ranks.get(both := parts[at] + parts[after[at]])) is not None:
                heapq.heappush(queue, (rank, at, both))

        for at in range(len(parts)):
            offer(at)
        while queue:
            _, at, both = heapq.heappop(queue)
            if parts[at] and after[at] < len(parts) and parts[at] + parts[after[at]] == both:
                gone = after[at]
                parts[at], parts[gone], after[at] = both, b"", after[gone]
                if after[at] < len(parts):
                    before[after[at]] = at
                offer(before[at])
                offer(at)
        return np.array([self.ranks[p] for p in parts if p], "<u4").tobytes()

    def encode(self, raw: bytes, ends: np.ndarray) -> list[bytes]:
        """Token ids of texts set end to end, as little-endian 32-bit numbers."""
        if not raw:
            return [b""] * (len(ends) - 1)
        texts = raw.decode("utf-8")
        lead = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)  # first byte of each character
        firsts = np.searchsorted(lead, ends[:-1][np.diff(ends) > 0])
        cuts = np.append(lead[piece_starts(texts, firsts)], len(raw))
        places = cuts.tolist()
        pieces = [raw[a:b] for a, b in zip(places, places[1:])]
        if len(self.known) > KNOWN_PIECES + len(self.ranks):
            self.known = {token: np.uint32(rank).tobytes() for token, rank in self.ranks.items()}
        self.learn({p for p in pieces if p not in self.known})
        row = np.searchsorted(cuts, ends).tolist()
        return [b"".join(map(self.known.__getitem__, pieces[a:b])) for a, b in zip(row, row[1:])]

    def decode(self, tokens: list[bytes]) -> list[bytes]:
        """The bytes that packed token ids of each text stand for."""
        lots = np.cumsum(np.fromiter((len(t) // 4 for t in tokens), np.int64, len(tokens))) // DECODED_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(lots)) + 1).tolist(), len(tokens)]
        return [text for start, stop in zip(cuts, cuts[1:]) for text in self.joined(tokens[start:stop])]

    def joined(self, tokens: list[bytes]) -> list[bytes]:
        sizes = np.fromiter((len(t) // 4 for t in tokens), np.int64, len(tokens))
        flat = np.frombuffer(b"".join(tokens), "<u4").astype(np.int32)
        self.db.register("tokens", pa.table({"row": np.repeat(np.arange(len(tokens)), sizes), "place": np.arange(len(flat)), "token": flat}))
        found = self.db.sql(DECODE).to_arrow_table()
        texts = [b""] * len(tokens)
        for row, text in zip(found["row"].to_pylist(), found["text"].to_pylist()):
            texts[row] = text.encode("latin-1")
        return texts


def _with_coder(frame: DataFrame, rank_path: str, source: str, steps: dict[str, Callable[[Coder, pa.Array], list[bytes]]], keep: list[str]) -> DataFrame:
    """The columns to keep and those that the steps add, block by block; each
    step reads what the one before it made, the first one ``source``. The rank
    file is sent along: executors need not see its path."""
    with open(rank_path, "rb") as file:
        ranks = frame.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are used again for other work, so nothing stays behind.
        with Coder(ranks.value) as coder:
            for block in row_blocks(batches, source, SPLIT_BYTES):
                columns, column = {name: block.column(name) for name in keep}, block.column(source)
                for name, step in steps.items():
                    columns[name] = column = pa.array(step(coder, column), pa.binary())
                yield pa.record_batch(columns)

    return frame.mapInArrow(task, StructType([*(frame.schema[name] for name in keep), *(StructField(name, BinaryType()) for name in steps)]))


def _encode(coder: Coder, texts: pa.Array) -> list[bytes]:
    raw, ends = text_bytes(texts)
    return coder.encode(raw.tobytes(), ends)


def _decode(coder: Coder, tokens: pa.Array) -> list[bytes]:
    return coder.decode(tokens.to_pylist())


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``tokens``: the ids of each row's whole text as packed
    little-endian 32-bit numbers. Null and empty texts have none; special
    tokens are ordinary text; repeated rows give repeated results."""
    return _with_coder(id_and_text(docs, id_col, text_col), rank_path, "text", {"tokens": _encode}, ["doc_id"])


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The rows with ``decoded`` added: the bytes that the packed ids in
    ``tokens`` stand for."""
    return _with_coder(encoded, rank_path, "tokens", {"decoded": _decode}, encoded.columns)


def round_trip(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, tokens and decoded in one pass over the texts."""
    return _with_coder(id_and_text(docs, id_col, text_col), rank_path, "text", {"tokens": _encode, "decoded": _decode}, ["doc_id"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, data_dir, "documents"), rank_path).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
