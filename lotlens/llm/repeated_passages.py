"""Removal of passages that an earlier document already holds.

Texts are cut into short stretches so that all places where one and the same
passage starts come into one shard: a stretch is a run of starts whose next 50
bytes have the same least hash of 24 bytes. First only these hashes are
compared. A stretch whose hash no other document has can't hold a repeated
passage, and its text stays where it is.

Each shard orders the suffixes of the other stretches by Larsson and Sadakane's
refinement up to the length that counts; suffixes in one group hold the same
passage, and the smallest document of a group keeps it.

A stretch that a smaller document has byte for byte goes as a whole. Such copies
are found before the shuffle and again in the shard, so a passage in very many
documents is sent and sorted a few times only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import BLOCK_BYTES, id_and_text, text_bytes
from lotlens.llm.suffixes import LIMIT, suffix_array
from lotlens.llm.words import factors, mixed
from lotlens.sources.tables import read_table

LENGTH = 50
GRAM = 24  # a multiple of 8
#: Text bytes for each shard of hashes.
HASHED_BYTES = 32 << 20
#: Bytes of stretches that are sorted at once.
SORTED_BYTES = 1 << 20
#: Values that are hashed at once.
PIECE = 1 << 15
#: A stretch of repeating bytes is cut here.
LONGEST = 1 << 16
LAST_ID = (1 << 63) - 1


def slid(step: Callable[[np.ndarray], np.ndarray], values: np.ndarray, width: int) -> np.ndarray:
    """What ``step`` gives for each run of ``width`` values, worked out in
    pieces that fit the processor's cache."""
    n = len(values) - width + 1
    return np.concatenate([step(values[at : min(at + PIECE, n) + width - 1]) for at in range(0, n, PIECE)]) if n > 0 else np.zeros(0, np.uint64)


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""

    def step(raw: np.ndarray) -> np.ndarray:
        padded = np.append(raw, np.zeros(16, np.uint8))
        eights = np.empty(len(raw) // 8 * 8 + 8, np.uint64)
        for k in range(8):
            eights[k::8] = padded[k : k + len(eights)].view(np.uint64)
        eights, n = mixed(eights), len(raw) - GRAM + 1
        return mixed(sum(eights[8 * k : 8 * k + n] * factor for k, factor in enumerate(factors(GRAM // 8))))

    return slid(step, raw, GRAM)


def least_hashes(hashes: np.ndarray) -> np.ndarray:
    """The least hash in the LENGTH bytes from each place on."""

    def step(least: np.ndarray) -> np.ndarray:
        width, wanted = 1, LENGTH - GRAM + 1
        while width < wanted:
            more = min(width, wanted - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        return least

    return slid(step, hashes, LENGTH - GRAM + 1)


def stretches(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each stretch, and its least hash."""
    least = least_hashes(hashes)
    n = len(least)
    if not n:
        return (np.zeros(0, np.int64),) * 2 + (least,)
    change = np.zeros(n + 1, np.int8)  # where starts begin and stop to have their whole passage in the text
    whole = np.diff(ends) >= LENGTH
    np.add.at(change, ends[:-1][whole], 1)
    np.add.at(change, ends[1:][whole] - LENGTH + 1, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    new = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
    new[::LONGEST] = True
    new[ends[:-1][ends[:-1] < n]] = True
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return first, stop, least[first]


def copies(hashes: np.ndarray, first: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which stretches a smaller id has byte for byte. Stretches are compared by
    the sum of their hashes, each times its place in the stretch."""
    sums = np.append(np.uint64(0), np.cumsum(hashes))
    placed = np.append(np.uint64(0), np.cumsum(hashes * np.arange(len(hashes), dtype=np.uint64)))
    stop = first + sizes - GRAM + 1
    name = placed[stop] - placed[first] - (first - 1).astype(np.uint64) * (sums[stop] - sums[first]) + sizes.astype(np.uint64)
    order = np.lexsort((ids, name))
    new = np.append(True, name[order][1:] != name[order][:-1])[: len(order)]
    found = np.empty(len(ids), bool)
    found[order] = ids[order] > ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return found


def gathered(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return raw[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def earlier_holders(raw: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For stretches set end to end: at which bytes a passage starts that a smaller id also has."""
    if len(raw) > LIMIT:
        return earlier_holders_in_parts(raw, sizes, ids)
    padded = np.append(raw, np.zeros(5, np.uint8)).astype(np.uint64)
    symbols = sum(padded[k : k + len(raw)] << np.uint64(8 * (4 - k)) for k in range(5))
    order, group = suffix_array(symbols, LENGTH, known=5)
    owner = np.repeat(ids, sizes)
    starts = np.arange(len(raw)) + LENGTH <= np.repeat(np.cumsum(sizes), sizes)
    least = np.full(len(raw), LAST_ID)
    order = order[starts[order]]
    heads = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])[: len(order)])
    if len(heads):
        least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(order))))
    return starts & (least < owner)


def earlier_holders_in_parts(raw: np.ndarray, sizes: np.ndarray, ids: np.ndarray, part_bytes: int = 64 << 20) -> np.ndarray:
    """The same for a shard too large for one suffix array, as a passage in very
    many documents makes it: passages are sorted whole, in parts by their first byte pair."""
    owner, found = np.repeat(ids, sizes), np.zeros(len(raw), bool)
    starts = np.flatnonzero(np.arange(len(raw)) + LENGTH <= np.repeat(np.cumsum(sizes), sizes))
    parts = len(starts) * LENGTH // part_bytes + 1
    part = (raw[starts].astype(np.int64) * 256 + raw[starts + 1]) * 40503 % 65521 % parts
    for k in range(parts):
        own = starts[part == k]
        if len(own):
            passages = np.ascontiguousarray(raw[own[:, None] + np.arange(LENGTH)]).view(f"V{LENGTH}").ravel()
            _, which = np.unique(passages, return_inverse=True)
            least = np.full(which.max() + 1, LAST_ID)
            np.minimum.at(least, which, owner[own])
            found[own] = least[which] < owner[own]
    return found


def packed_by(shard: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row per shard, given in order, with each column's values packed."""
    heads = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)])
    stops = np.append(heads[1:], len(shard))
    packed = {name: pa.array([values[a:b].tobytes() for a, b in zip(heads, stops)], pa.binary()) for name, values in columns.items()}
    return {"shard": pa.array(shard[heads].astype(np.int64))} | packed


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


class Block:
    """The texts of one block in a fixed order, end to end."""

    def __init__(self, table: pa.Table) -> None:
        table = table.select(["doc_id", "text", "block"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.number = table["block"][0].as_py()
        self.doc_ids = table["doc_id"].to_numpy()
        self.raw, self.ends = text_bytes(table["text"].chunk(0))

    def cut(self) -> None:
        """Find the stretches, and name each by its least hash."""
        self.hashes = gram_hashes(self.raw)
        self.first, last, least = stretches(self.hashes, self.ends)
        self.sizes = last - self.first + LENGTH
        self.ids = self.doc_ids[np.searchsorted(self.ends, self.first, side="right") - 1]
        self.names = mixed(least)
        self.order = np.argsort(self.names, kind="stable")
        names = self.names[self.order]
        self.new = np.append(True, names[1:] != names[:-1])[: len(names)]


def shard_of(names: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of names, so names in order are in order of their shards too."""
    return ((names >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def repeats_in_shard(raw: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of stretches set end to end: which one, start and end of each repeated span."""
    before = np.cumsum(sizes) - sizes
    copy = copies(gram_hashes(raw), before, sizes, ids)
    whole = np.flatnonzero(copy)

    # Equal passages have the same least hash: a stretch alone with its own has none.
    left = np.flatnonzero(~copy)
    _, which, times = np.unique(names[left], return_inverse=True, return_counts=True)
    left = left[times[which] > 1]
    found = earlier_holders(gathered(raw, before[left], sizes[left]), sizes[left], ids[left])
    edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    first, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # a stretch ends with bytes where nothing starts
    before = np.cumsum(sizes[left]) - sizes[left]
    piece = np.searchsorted(before, first, side="right") - 1
    shift = starts[left][piece] - before[piece]
    return (
        np.append(whole, left[piece]),
        np.append(starts[whole], first + shift),
        np.append((starts + sizes)[whole], stop + shift + LENGTH - 1),
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row.

    A byte goes when it lies in LENGTH bytes that also start in a document of a
    smaller integer id. Null ids come after all others; null texts are empty.
    Ids name documents: rows that repeat an id must repeat its text.
    """
    rows = id_and_text(docs, id_col, text_col).select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, hash_shards = int(size // BLOCK_BYTES) + 1, int(size // HASHED_BYTES) + 1
    # Dealt out once: all three steps below read the same shuffled blocks.
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))

    def name(table: pa.Table) -> pa.Table:
        """The names in a block: six bytes each, the last bit telling whether two of its documents have it."""
        block = Block(table)
        block.cut()
        ids, heads = block.ids[block.order], np.flatnonzero(block.new)
        shared = ids[heads] != ids[np.append(heads[1:], len(ids))[: len(heads)] - 1]
        names = block.names[block.order][heads]
        sent = (names >> np.uint64(16) & ~np.uint64(1)) | shared
        columns = packed_by(shard_of(names, hash_shards), {"names": sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]})
        return pa.table({"block": pa.array([block.number] * len(columns["shard"]), pa.int64())} | columns)

    def compare(table: pa.Table) -> pa.Table:
        """For each block a bit per name: whether two documents have it."""
        parts = [np.frombuffer(part, np.uint8).reshape(-1, 6) for part in table["names"].to_pylist()]
        sent = np.zeros((sum(map(len, parts)), 8), np.uint8)
        sent[:, :6] = np.concatenate(parts)
        sent = sent.view(np.uint64).ravel()
        order = np.argsort(sent >> np.uint64(1))
        names = sent[order] >> np.uint64(1)
        same = names[1:] == names[:-1]
        shared = (sent & np.uint64(1)).astype(bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        stops = np.cumsum([len(part) for part in parts])
        bits = [np.packbits(part).tobytes() for part in np.split(shared, stops[:-1])]
        return pa.table({"block": table["block"], "shard": table["shard"], "shared": pa.array(bits, pa.binary())})

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The stretches whose names two documents have, by shard."""
        columns = {"ids": np.int64, "starts": np.int32, "sizes": np.int32, "names": np.uint32, "pieces": np.uint8}
        if not table.num_rows or not answers.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "shard": pa.array([], pa.int64())} | {c: pa.array([], pa.binary()) for c in columns})
        block = Block(table)
        block.cut()
        heads = np.flatnonzero(block.new)
        counts = np.bincount(shard_of(block.names[block.order][heads], hash_shards), minlength=hash_shards)
        answers = answers.sort_by("shard")
        shared = np.concatenate([
            np.unpackbits(np.frombuffer(bits, np.uint8), count=counts[shard]) for shard, bits in zip(answers["shard"].to_pylist(), answers["shared"].to_pylist())
        ]).astype(bool)
        turn = block.order[shared[np.cumsum(block.new) - 1]]
        first, sizes, names, ids = block.first[turn], block.sizes[turn], block.names[turn], block.ids[turn]
        copy = copies(block.hashes, first, sizes, ids)
        sent = np.where(copy, 0, sizes)  # of a copy only the place travels
        shard = shard_of(names, n_blocks)
        values = {"ids": ids, "starts": first, "sizes": np.where(copy, -sizes, sizes), "names": names & np.uint64(0xFFFFFFFF)}
        packed = packed_by(shard, {c: v.astype(columns[c]) for c, v in values.items()})
        pieces, places = gathered(block.raw, first, sent).tobytes(), np.append(0, np.cumsum(sent))
        heads = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)])
        packed["pieces"] = pa.array([pieces[places[a] : places[b]] for a, b in zip(heads, np.append(heads[1:], len(shard)))], pa.binary())
        return pa.table({"block": pa.array([block.number] * len(heads), pa.int64())} | packed)

    def match(table: pa.Table) -> pa.Table:
        """Start and end in its block of each repeated span, by block."""
        ids, starts, sizes, names, raw = (
            unpacked(table[c], kind) for c, kind in (("ids", np.int64), ("starts", np.int32), ("sizes", np.int32), ("names", np.uint32), ("pieces", np.uint8))
        )
        block = np.repeat(table["block"].to_numpy(), [len(part) // 8 for part in table["ids"].to_pylist()])
        starts, sizes = starts.astype(np.int64), sizes.astype(np.int64)
        before = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
        copy = np.flatnonzero(sizes < 0)
        found = [(block[copy], starts[copy], (starts - sizes)[copy])]
        parts = len(raw) // SORTED_BYTES + 1
        part = np.where(sizes > 0, names % np.uint32(parts), parts)
        for k in range(parts):
            own = np.flatnonzero(part == k)
            if len(own):
                which, start, end = repeats_in_shard(gathered(raw, before[own], sizes[own]), ids[own], starts[own], sizes[own], names[own])
                found.append((block[own][which], start, end))
        block, starts, ends = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((starts, block))
        packed = packed_by(block[order], {"starts": starts[order].astype(np.int32), "ends": ends[order].astype(np.int32)})
        return pa.table({"block": packed.pop("shard")} | packed)

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        block = Block(table)
        n = len(block.raw)
        edges = np.bincount(unpacked(spans["starts"], np.int32), minlength=n + 1) - np.bincount(unpacked(spans["ends"], np.int32), minlength=n + 1)
        gone = np.cumsum(edges)[:n] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = block.ends[:-1][block.ends[:-1] < n]
        opens[edge] = gone[edge]  # a text's first span is its own, even right after another text's last one
        in_each = lambda marks: np.diff(np.append(0, np.cumsum(marks))[block.ends])
        sizes, removed = np.diff(block.ends), in_each(gone)
        kept_ends = np.append(0, np.cumsum(sizes - removed)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(kept_ends), pa.py_buffer(block.raw[~gone].tobytes())])
        return pa.table({"doc_id": block.doc_ids, "n_bytes": sizes, "n_removed": removed, "n_spans": in_each(opens), "kept": kept})

    of_block = blocks.groupBy("block")
    answers = of_block.applyInArrow(name, "block long, shard long, names binary").groupBy("shard").applyInArrow(compare, "block long, shard long, shared binary")
    sent = of_block.cogroup(answers.groupBy("block")).applyInArrow(send, "block long, shard long, ids binary, starts binary, sizes binary, names binary, pieces binary")
    spans = sent.groupBy("shard").applyInArrow(match, "block long, starts binary, ends binary")
    return (
        of_block.cogroup(spans.groupBy("block"))
        .applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
