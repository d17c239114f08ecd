"""Similarity join of documents by the Jaccard index of their word shingles.

Two sets that are similar enough share part of a short prefix when all sets are
ordered alike, common shingles last. Small sets enumerate the pairs of shingles
in their prefix as keys, large sets are found by scanning the inverted lists of
single prefix shingles; a cost estimate over the set sizes draws the line
between them. Where a key stands in two sets bounds what they can share, and so
do short sketches of the sets. Only the sets of the few pairs that are left are
sent to be compared.

Each list is put in several random orders, and neighbours are compared first: the
links between them join nearly all sets of a group. After that only sets that are
still in different groups are compared, so the many pairs within a group of near
copies are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text, row_blocks, text_bytes
from lotlens.llm.components import connected_components
from lotlens.llm.words import UNSPACED, factors, mixed, shingle_hashes, word_hashes
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
#: Shingles known as common in every task, at most; and how often one task must meet a shingle to report it.
COMMON, REPORTED = 500_000, 4
HELD_SHINGLES = 16_000_000
#: Random orders in which neighbours are compared, for each of two passes, and the
#: length up to which a list has only the first of them.
ORDERS, SHORT_LIST = 6, 16
#: How far a set looks for others that it can link with.
REACH = 4
#: Documents whose ids are sent to every task instead of sorting all texts by id: 16 bytes each.
BROADCAST_IDS = 1_000_000
#: Bits of the longest sketch.
SKETCH_BITS = 1 << 20
#: What scanning an inverted list costs for each key, against writing the key.
SCAN_COST = 3


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in order, and where each text's start.
    A text of fewer words has one shingle, one without words none."""
    words, firsts = word_hashes(*text_bytes(texts), UNSPACED)
    sizes = np.diff(firsts)
    padded = np.append(words, np.zeros(SHINGLE - 1, np.uint64))
    full = np.repeat(np.maximum(sizes - SHINGLE + 1, (sizes > 0).astype(np.int64)), sizes) > np.arange(len(words)) - np.repeat(firsts[:-1], sizes)
    hashes = shingle_hashes(padded, SHINGLE)
    for row in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        short = np.append(words[firsts[row] : firsts[row + 1]], np.zeros(SHINGLE - sizes[row], np.uint64))
        hashes[firsts[row]] = shingle_hashes(short, SHINGLE)[0]
    text = np.repeat(np.arange(len(texts)), sizes)[full]
    found = [np.unique(part) for part in np.split(hashes[full], np.searchsorted(text, np.arange(1, len(texts))))]
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def set_names(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set, equal for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(17)), dtype=np.uint64))
    return mixed(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def set_sketches(shingles: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles fall on each of some
    bits, two to four for each shingle. Sets differ in at least as many shingles
    as their sketches do in bits."""
    sizes = np.diff(firsts)
    bits = np.minimum(1 << np.ceil(np.log2(np.maximum(2 * sizes, 8))).astype(np.int64), SKETCH_BITS)
    starts = np.append(0, np.cumsum(bits))
    places = np.repeat(starts[:-1], sizes) + (shingles & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(places, minlength=starts[-1]) & 1).astype(np.uint8), bitorder="little").tobytes()
    ends = (starts // 8).tolist()
    return [packed[a:b] for a, b in zip(ends, ends[1:])]


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least are in only one of the sets with these sketches."""
    short, long = sorted((a, b), key=len)
    bits, half = int.from_bytes(long, "little"), len(long) * 4
    while half >= len(short) * 8:  # the longer one folded is a sketch of fewer bits
        bits, half = bits >> half ^ bits & (1 << half) - 1, half // 2
    return (bits ^ int.from_bytes(short, "little")).bit_count()


def common_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts have, at most COMMON of them, and the power of
    two of how many. They only decide the order of the prefixes, rare shingles
    first, so any choice gives the same links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"shingle": found[n >= REPORTED].view(np.int64), "n": n[n >= REPORTED]})

        for block in row_blocks(batches):
            held.append(shingle_sets(block.column("text"))[0])
            if sum(map(len, held)) > HELD_SHINGLES:
                yield report()
                held.clear()
        if held:
            yield report()

    counts = rows.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    powers = {int(r["power"]): r["shingles"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("shingles")).collect()}
    least = max(powers, default=0) + 1
    while least > 0 and sum(n for p, n in powers.items() if p >= least - 1) <= COMMON:
        least -= 1
    found = counts.where(F.col("n") >= 1 << least).select("shingle", F.floor(F.log2("n")).alias("power")).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["power"].to_numpy()[order].astype(np.uint64)


def prefix(size: np.ndarray | int, shared: int) -> np.ndarray | int:
    """How many first shingles hold ``shared`` common ones of any similar pair."""
    return size - (size * PERCENT + 99) // 100 + shared


def light_limit(sizes: list[tuple[int, int]]) -> int:
    """The largest set size for which pairs of shingles are the cheaper keys.
    ``sizes`` has set sizes and their numbers of sets."""
    best, limit = None, 0
    for bound in range(0, 65, 4):
        pairs = sum(n * prefix(s, 2) * (prefix(s, 2) - 1) // 2 for s, n in sizes if s * PERCENT <= bound * 100)
        lists = sum(n * prefix(s, 1) * SCAN_COST for s, n in sizes if s > bound)
        if best is None or pairs + lists < best:
            best, limit = pairs + lists, bound
    return limit


def may_link(a: str, b: str) -> Column:
    """Whether two sets can be similar that share a key. ``rest`` is how many
    shingles they can share if this key has the first ones in common."""
    rest = F.least(F.col(f"{a}.rest"), F.col(f"{b}.rest"))
    return rest * (100 + PERCENT) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * PERCENT


def unlike_left_out(pairs: DataFrame, holders: DataFrame) -> DataFrame:
    """Pairs (a, b) without those whose sketches show that they are not similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            differing = np.fromiter((least_difference(a, b) for a, b in sketches), np.int64, batch.num_rows)
            kept = differing * (100 + PERCENT) <= batch.column("sizes").to_numpy() * (100 - PERCENT)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    one, two = (holders.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"size_{side}")) for side in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
    return both.mapInArrow(compare, "a long, b long")


def links(pairs: DataFrame, holders: DataFrame, rows: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose sets are similar. ``holders`` has each set's
    node, sketch, size and the id of a row in ``rows`` with its text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            shingles, firsts = shingle_sets(block.column("text"))
            column = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(shingles.view(np.int64)))
            kept = pa.array(set_names(shingles, firsts) == block.column("node").to_numpy())  # not another row with this id
            yield pa.record_batch({"node": block.column("node"), "shingles": column}).filter(kept)

    pairs = unlike_left_out(pairs, holders).checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = holders.join(nodes, "node", "left_semi").select("doc_id", "node").checkpoint()
    if wanted.count() <= BROADCAST_IDS and rows.schema["doc_id"].dataType.simpleString() in ("int", "bigint"):
        wanted = F.broadcast(wanted)
    # Kept by node, so that only pairs are sent to the sets. A lost part is computed again.
    compared = (
        rows.join(wanted, "doc_id").select("text", "node").mapInArrow(sets, "node long, shingles array<long>")
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").dropDuplicates(["node"])
        .persist(StorageLevel.DISK_ONLY)
    )
    one, two = (compared.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    both = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    similar = both * (100 + PERCENT) >= (F.size("of_a") + F.size("of_b")) * PERCENT
    found = pairs.join(one, "a").join(two, "b").where(similar).select("a", "b").checkpoint()
    compared.unpersist()
    return found


def pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")]


def neighbours(placed: DataFrame, first: int) -> DataFrame:
    """Pairs (a, b) that may link, are in different groups and stand side by side
    in one of ORDERS random orders of a list, counted from ``first``."""
    own = F.struct("node", "size", "rest", "component")
    lists = Window.partitionBy("key")
    before = [F.lag(own).over(lists.orderBy(F.xxhash64("node", F.lit(first + k)))) for k in range(ORDERS)]
    sides = placed.select(own.alias("one"), F.count("*").over(lists).alias("n"), F.array(*before).alias("before"))
    sides = sides.select("one", F.explode(F.when(F.col("n") > SHORT_LIST, F.col("before")).otherwise(F.slice("before", 1, 1))).alias("two"))
    return sides.where((F.col("one.component") != F.col("two.component")) & may_link("one", "two")).select(*pair("one", "two")).distinct()


def pairs_between_groups(placed: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a key, may link and are in different groups."""
    parts = placed.groupBy("key", "component").agg(F.struct(F.min("size").alias("size"), F.max("rest").alias("rest")).alias("part"))
    open_ = parts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    parts = parts.join(open_, "key", "left_semi")
    one = parts.select("key", F.col("component").alias("in_a"), F.col("part").alias("a"))
    two = parts.select("key", F.col("component").alias("in_b"), F.col("part").alias("b"))
    meeting = one.join(two, "key").where((F.col("in_a") < F.col("in_b")) & may_link("a", "b")).select("key", "in_a", "in_b", F.col("b").alias("others"))
    members = {side: placed.select("key", F.col("component").alias(f"in_{side}"), F.struct("node", "size", "rest").alias(side)) for side in "ab"}
    # Members that can't link with any of the other group go before they are paired.
    one, two = meeting.alias("m"), members["a"].alias("s")
    able = one.join(two, (F.col("m.key") == F.col("s.key")) & (F.col("m.in_a") == F.col("s.in_a")) & may_link("a", "others")).select("m.key", "in_b", "a")
    pairs = able.join(members["b"], ["key", "in_b"])
    return pairs.where(may_link("a", "b")).select(*pair("a", "b")).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links reach).

    Texts link when their shingle sets have a Jaccard index of PERCENT or more.
    Null and empty texts link with nothing. Rows without an id link only with
    equal sets. Repeated rows give repeated results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            shingles, firsts = shingle_sets(block.column("text"))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "n_shingles": np.diff(firsts), "node": set_names(shingles, firsts), "sketch": pa.array(set_sketches(shingles, firsts), pa.binary())})

    named = rows.mapInArrow(name, f"doc_id {id_type}, n_shingles long, node long, sketch binary").checkpoint()
    limit = light_limit([tuple(r) for r in named.where("n_shingles <= 100").groupBy("n_shingles").count().collect()])
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(rows))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            shingles, firsts = shingle_sets(block.column("text"))
            nodes, (often, powers) = set_names(shingles, firsts), common.value
            ordered = mixed(shingles) >> np.uint64(6)
            if len(often):
                where = np.minimum(np.searchsorted(often, shingles), len(often) - 1)
                ordered |= np.where(often[where] == shingles, powers[where], np.uint64(0)) << np.uint64(58)
            found, owners, sizes, rests, seen = [], [], [], [], set()
            for node, start, stop in zip(nodes.tolist(), firsts[:-1].tolist(), firsts[1:].tolist()):
                size = stop - start
                if not size or node in seen:  # copies have the same keys
                    continue
                seen.add(node)
                own = np.sort(ordered[start:stop])
                if size > limit:
                    found.append(own[: prefix(size, 1)])
                    owners.append(np.full(len(found[-1]), node))
                    rests.append(size - np.arange(len(found[-1]), dtype=np.int32))
                if size * PERCENT <= limit * 100:
                    a, b = np.triu_indices(min(prefix(size, 2), size), 1)
                    one, two = factors(2, 9)
                    found.append(mixed(own[a] * one + own[b] * two))
                    owners.append(np.full(len(a), node))
                    rests.append((size - b + 1).astype(np.int32))
                sizes.append(np.full(sum(map(len, found)) - sum(map(len, sizes)), size, np.int32))
            if found:
                yield pa.record_batch({"key": np.concatenate(found).view(np.int64), "size": np.concatenate(sizes), "rest": np.concatenate(rests), "node": np.concatenate(owners)})

    by_node = Window.partitionBy("key").orderBy("node")
    lists = (
        rows.select("text")
        .mapInArrow(keys, "key long, size int, rest int, node long")
        .withColumns({"before": F.lag("node").over(by_node), "after": F.lead("node").over(by_node)})
        # Most keys have one set only. Of copies one is enough.
        .where("(before is not null or after is not null) and not node <=> before")
        .select("key", "node", "size", "rest")
    )
    # In a short list all others are in reach, and a set that can't link with any of them goes.
    own = F.struct("size", "rest")
    others = F.array(*[F.lag(own, step).over(by_node) for step in range(-REACH, REACH + 1) if step])
    linkable = f"exists(others, o -> least(rest, o.rest) * {100 + PERCENT} >= (size + o.size) * {PERCENT})"
    lists = (
        lists.withColumns({"others": others, "n": F.count("*").over(Window.partitionBy("key"))})
        .where((F.col("n") > REACH + 1) | F.expr(linkable))
        .drop("others", "n")
        .checkpoint()
    )

    listed = named.join(lists.select("node").distinct(), "node", "left_semi")
    holders = listed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).checkpoint()
    found, placed, whole = None, lists.withColumn("component", F.col("node")), Window.partitionBy("key")
    for first in (0, ORDERS):
        new = links(neighbours(placed, first), holders, rows)
        found = found.unionByName(new) if found else new
        # Lists of two have been compared, and lists within one group need no more.
        placed = (
            placed.drop("component").join(connected_components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
            .withColumns({"n": F.count("*").over(whole), "least": F.min("component").over(whole), "most": F.max("component").over(whole)})
            .where("n > 2 and least != most")
            .drop("n", "least", "most")
            .checkpoint()
        )
    groups = connected_components(found.unionByName(links(pairs_between_groups(placed), holders, rows)))
    grouped = named.drop("sketch").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, without those similar to a row of a
    smaller id. Rows without an id stay."""
    name = "_" * (1 + max(map(len, docs.columns)))  # no column is called like this
    dropped = similar_groups(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias(name))
    return docs.join(dropped, F.col(id_col) == F.col(name), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
