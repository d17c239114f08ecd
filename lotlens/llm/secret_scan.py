"""Secrets in text: known formats, and strings that nothing nearby explains.

Passwords and keys in known formats are found by pattern. Beyond these, each
candidate string in a sensitive context is compressed with zstandard after a
dictionary of common identifiers and the text around it. Names of variables and
words repeat parts of that dictionary and shrink; a random key adds about as
many bytes as it is long, and is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text, row_blocks
from lotlens.sources.tables import read_table

# Kind, pattern, the group that is measured and its least length, and what a
# text with a match holds in lower case.
FORMATS = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, ("passw", "secret", "token", "key")),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    ("hex", r"[0-9a-f]{16,}", 0, 16, ()),
)
SENSITIVE = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer|private|cookie|session|signature", re.A | re.I)
SIGNS = "A-Za-z0-9+/_-"
# Line breaks may be written as a backslash and a letter.
START = re.compile(rf"(?<![{SIGNS}])(?!(?<=\\)[nr])[{SIGNS}]|(?<=\\[nr])[{SIGNS}]")
# An assignment sign is no part of a candidate, except as padding at its end.
CANDIDATE = re.compile(rf"(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[{SIGNS}]{{12,}}(?:={{1,2}}(?![={SIGNS}]))?")
BETWEEN = re.compile(r"(?:\\[nr]|[^\w+/-])*")  # parts of one secret
LAST_LINE = re.compile(r"(?:\\[nr]|\s)+([A-Za-z0-9+/]+={0,2})(?:\\[nr]|\s)*-----END")  # of a key, however short
#: Characters that are compressed at once: in longer ones even random letters
#: shrink, as only 64 different ones occur.
PIECE = 256
IDENTIFIERS = (
    "access account address admin api application authorization base bearer bucket build cache certificate client code "
    "commit config connection content cookie count credential data database date default description device digest "
    "document domain download email encoding endpoint environment error event example expires field file format function "
    "github google group hash header host html http https identifier image index input instance integer item json key "
    "language license link list local login manager message method model module name number object option order output "
    "package page parameter parent password path payload platform policy port prefix private process project property "
    "protocol public query random record reference region release request resource response result return root schema "
    "script secret section security server service session signature source status storage string system table target "
    "template test text timestamp title token type update upload user username value variable version window www "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2019 2020 2021 2022 2023 2024 2025"
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(1)
def formats() -> tuple:
    return tuple((kind, re.compile(p, re.A | re.I if kind == "assign" else 0), g, n, needs) for kind, p, g, n, needs in FORMATS)


def known_formats(text: str, lower: str) -> list[tuple[int, int, str]]:
    """Matches of the known formats: start, end and kind, in order of start, then of kind."""
    found = [
        (m.start(), k, m.end(), kind)
        for k, (kind, pattern, group, least, needs) in enumerate(formats())
        if not needs or any(word in lower for word in needs)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@lru_cache(1)
def primed() -> zstandard.ZstdCompressor:
    """A compressor that has already seen the common identifiers."""
    snake, camel = f"_{IDENTIFIERS.replace(' ', '_')}_", IDENTIFIERS.title().replace(" ", "")
    dictionary = zstandard.ZstdCompressionDict((snake + camel).encode(), zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def novelty(candidate: str, around: str) -> float:
    """Bytes that the candidate adds to what surrounds it, for each of its own."""
    context = around.encode()
    alone = len(primed().compress(context))
    pieces = (candidate[k : k + PIECE].encode() for k in range(0, len(candidate), PIECE))
    return sum(len(primed().compress(context + piece)) - alone for piece in pieces) / len(candidate)


def parts_from(text: str, at: int) -> list[re.Match]:
    """The candidate at a place and all that follow with only signs or white
    space between, such as the lines of a key or the parts of a dotted token."""
    parts = []
    while part := CANDIDATE.match(text, at):
        parts.append(part)
        at = BETWEEN.match(text, part.end()).end()
    return parts


def novel_strings(text: str, base: list[tuple[int, int, str]], threshold: float, before: int, around: int) -> Iterator[tuple[int, int, str]]:
    """Incompressible candidates that start within ``before`` characters after a
    sensitive word, and those that directly follow them."""
    starts, ends = [start for start, _, _ in base], list(accumulate((end for _, end, _ in base), max))
    done = 0
    for word in SENSITIVE.finditer(text):
        while start := START.search(text, max(done, word.end()), word.end() + before + 1):
            parts = parts_from(text, start.start())
            done = parts[-1].end() if parts else start.end()
            # Parts don't explain each other, unless they are the same.
            times = Counter(m[0] for m in parts)
            context = text[max(0, start.start() - around) : start.start()] + text[done : done + around]
            last = 0
            for m in parts:
                known = bisect_left(starts, m.end())
                if times[m[0]] == 1 and not (known and ends[known - 1] > m.start()) and novelty(m[0], context) >= threshold:
                    last = m.end()
                    yield m.start(), last, "novel"
            if last == done and (rest := LAST_LINE.match(text, done)):
                done = rest.end(1)
                yield *rest.span(1), "novel"


def find_secrets(docs: DataFrame, threshold: float = 0.8, before: int = 40, around: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ``base`` (spans of the known formats) and ``added`` (kind
    ``novel``), in code points with exclusive ends. Null and empty texts have
    none; repeated rows give repeated results."""
    rows = id_and_text(docs, id_col, text_col)
    # pyarrow type of SPANS
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            base, added = [], []
            for text in block.column("text").to_pylist():
                lower = (text or "").lower()
                known = known_formats(text or "", lower)
                novel = list(novel_strings(text, known, threshold, before, around)) if lower else []
                for column, found in ((base, known), (added, novel)):
                    column.append([{"kind": k, "start": s, "end": e} for s, e, k in found])
            yield pa.record_batch({"doc_id": block.column("doc_id"), "base": pa.array(base, spans), "added": pa.array(added, spans)})

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, base {SPANS}, added {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, and the spans as text and digest."""
    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in FORMATS]
    found = find_secrets(read_table(spark, data_dir, "documents"))
    by_start = "array_sort(concat(base, added), (a, b) -> a.start - b.start)"
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined(by_start).alias("spans"))
