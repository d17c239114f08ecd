"""Raw export lines to CSV records, and records to fields picked by position.

A line-reading job sees an export as physical lines. A record of a header
CSV file can span several lines when a quoted field holds a line break, so
lines must be joined into records before their fields can be split. The
input is a DataFrame of lines, ``file_name, line_number, line`` (1-based
line numbers, unique per file), such as a table of an export's lines.

Finding record boundaries at scale
----------------------------------
Whether a line starts a record depends on whether the lines before it leave a
quoted field open. What one line does is known without its neighbours: for each
of the two states before it (outside or inside quotes) there is one state after
it. These small rules can be chained in any grouping, so no task ever holds a
whole file:

1. Lines are cut into chunks of ``chunk_lines`` consecutive line numbers.
   Within a chunk a window chains the rules of the lines, for either state
   before the chunk, and notes the last line that would start a record.
2. Per chunk, a small table holds the chained rule and those line numbers. A
   window over the chunks of each file (one row per chunk) gives the state at
   each chunk's start and the start line of the record still open there.
3. Joining the chunk table back gives every line its record's first line.
   The chunk table is tiny (one row per chunk), so Spark broadcasts it when
   its measured size allows. It is computed from a pass that shuffles only
   line numbers and rules, so the line text is shuffled once.

Single-line records, nearly all of them, are complete at this point; only
the lines of multi-line records are grouped and concatenated (in line
order, joined by ``\\n``).

Quotes
------
A ``"`` opens quoted text only as the first character of a field. Inside,
``""`` is one quote and any other ``"`` closes the text; what follows up to the
next comma is kept as it is. So a stray quote (``19" wheels``) changes nothing
but its own field. Text that is never closed runs on to the next quote. Where
lines are known that can only start a record, ``record_start`` describes them,
and such text ends there instead, so that a broken record harms no other.

Fields are split by the same rules, with one JVM regular expression per
record. Empty fields are ``''``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.numbers import parse_double, parse_integer
from lotlens.sources.schema import COMPUTED_FIELDS, FIELD_POSITIONS, LISTING_FIELD_COUNT

# Quoted text without its closing quote. Possessive quantifiers keep the
# matcher from recursing once per escape.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'

# One field including its leading comma: a quoted part followed by any
# characters up to the next comma, quoted text that is never closed, or an
# unquoted run.
FIELD_WITH_COMMA = rf',({QUOTED}(?:"[^,]*|\z)|[^,]*)'

# The same without text that is never closed.
CLOSED_FIELD = rf',(?:{QUOTED}"[^,]*+|(?!")[^,]*+)'

# A quoted field: the quoted content and what follows the closing quote.
QUOTED_FIELD = r'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\z'

# The first line of a listing's record: a vehicle number and the eleven fields
# between it and the description.
LISTING_START = r'^[A-Z0-9]{17},(?:(?:"[^"]*"|[^",]*),){11}'

DEFAULT_CHUNK_LINES = 1 << 18


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob of export files as ``file_name, line_number,
    line`` rows (1-based line numbers, line breaks removed).

    Each file is read whole and split at ``\n`` (a ``\r`` before it is
    dropped), one task per file, since line numbers need the lines before
    them. Exports that are too large for that should be stored as a table of
    lines; every function below accepts either.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    # A file ending in a line break has no further line after it.
    last = F.max("pos").over(Window.partitionBy("file_name"))
    lines = lines.withColumn("_last", last).where(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("long").alias("line_number"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def leaves_open(text: Column) -> Column:
    """Whether quoted text is still open after these fields (0 or 1)."""
    unread = F.regexp_replace(F.concat(F.lit(","), text), CLOSED_FIELD, "")
    return (unread != "").cast("int")


def _rules(line: Column, record_start: str | None) -> dict[str, Column]:
    """What a line does: the state after it (1: inside quotes) for either state
    before it, and whether it starts a record whatever comes before."""
    quoted = F.contains(line, F.lit('"'))
    first = line.rlike(record_start) if record_start else F.lit(False)
    outside = F.when(quoted, leaves_open(line)).otherwise(0)
    inside = F.when(first, outside).when(quoted, leaves_open(F.concat(F.lit('"'), line))).otherwise(1)
    return {"first": first, "if_outside": outside, "if_inside": inside}


def _chained(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Adds the state before each row, ``outside`` and ``inside``, for either
    state before the first row of its group.

    A row either sets the state, keeps it or turns it round. So the state is
    what the last setting row gave, turned once for every turning row since.
    """
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("if_outside") > F.col("if_inside")).cast("int")
    rows = rows.withColumn("turned", F.coalesce(F.sum(turns).over(before), F.lit(0)))
    given = F.when(F.col("if_outside") == F.col("if_inside"), (F.col("if_outside") + F.col("turned")) % 2)
    rows = rows.withColumn("given", F.last(given, ignorenulls=True).over(before))
    return rows.withColumns({
        "outside": (F.coalesce("given", F.lit(0)) + F.col("turned")) % 2,
        "inside": (F.coalesce("given", F.lit(1)) + F.col("turned")) % 2,
    }).drop("turned", "given")


def _chunk_windows(lines: DataFrame) -> DataFrame:
    """Per line: the state before it for either state before its chunk, and the
    last line so far that starts a record in either case."""
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = _chained(lines, ["file_name", "chunk"], "line_number")
    return chained.withColumns({
        f"start_if_{state}": F.max(F.when(F.col("first") | (F.col(state) == 0), F.col("line_number"))).over(upto) for state in ("outside", "inside")
    })


def _state_after(before: str) -> Column:
    return F.when(F.col(before) == 0, F.col("if_outside")).otherwise(F.col("if_inside"))


def records_from_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    number_col: str = "line_number",
    line_col: str = "line",
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    record_start: str | None = None,
) -> DataFrame:
    """Join physical lines into CSV records.

    Returns ``file_name, line_number, record, n_lines``: the record text, the
    number of its first line and how many lines it spans. Every line belongs
    to exactly one record. Quoted text that is never closed runs to the end of
    its file, or to the next line that matches the pattern ``record_start``.

    The chunk table is computed from a pass that shuffles only line numbers
    and rules; the line text is shuffled once, and both record branches share
    that shuffle.
    """
    # Rename only when needed: a no-op alias would make the plans of the two
    # record branches differ, and Spark could no longer share their shuffle.
    for source, target in ((file_col, "file_name"), (number_col, "line_number"), (line_col, "line")):
        if source != target:
            lines = lines.withColumnRenamed(source, target)
    chunk = F.floor((F.col("line_number") - 1) / F.lit(chunk_lines)).cast("long")
    return chunked_records(lines.select("file_name", "line_number", "line").withColumn("chunk", chunk), record_start)


def chunked_records(lines: DataFrame, record_start: str | None = None) -> DataFrame:
    """:func:`records_from_lines` for lines that name their ``chunk``: any run of
    consecutive lines of a file, numbered in file order."""
    base = lines.select("file_name", "chunk", "line_number", "line").withColumns(_rules(F.col("line"), record_start))
    local = _chunk_windows(base)
    marks = _chunk_windows(base.drop("line"))
    chunks = marks.groupBy("file_name", "chunk").agg(
        F.max_by(_state_after("outside"), "line_number").alias("if_outside"),
        F.max_by(_state_after("inside"), "line_number").alias("if_inside"),
        F.max("start_if_outside").alias("last_if_outside"),
        F.max("start_if_inside").alias("last_if_inside"),
    )
    # A file starts outside quotes.
    chunks = _chained(chunks, ["file_name"], "chunk").withColumnRenamed("outside", "open")
    last_start = F.when(F.col("open") == 0, F.col("last_if_outside")).otherwise(F.col("last_if_inside"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_name", "chunk", "open", F.max(last_start).over(earlier).alias("carry"))

    placed = local.join(chunks, ["file_name", "chunk"], "inner")
    outside = F.col("open") == 0
    state = F.when(outside, F.col("outside")).otherwise(F.col("inside"))
    own = F.when(outside, F.col("start_if_outside")).otherwise(F.col("start_if_inside"))
    placed = placed.select(
        "file_name",
        "line_number",
        "line",
        F.coalesce(own, F.col("carry")).alias("record_start"),
        ((F.col("first") | (state == 0)) & (F.col("if_outside") == 0)).alias("whole"),
    )

    # Both branches read the same columns (a single-line record's start is
    # its own line), so their plans match and Spark shares one shuffle of
    # the line text between them.
    single = placed.where("whole").select(
        "file_name", F.col("record_start").alias("line_number"), F.col("line").alias("record"), F.lit(1).alias("n_lines")
    )
    return single.unionByName(joined_lines(placed.where("NOT whole")))


def started_records(lines: DataFrame, record_start: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of an export whose quotes cannot be relied on: each starts at a
    line that matches ``record_start`` and runs to the next one or to the end of
    its file. Lines before a file's first record are left out.

    Returns the columns of :func:`records_from_lines`.
    """
    chunk = F.floor((F.col("line_number") - 1) / F.lit(chunk_lines)).cast("long")
    rows = lines.select("file_name", chunk.alias("chunk"), "line_number", "line", F.col("line").rlike(record_start).alias("first"))
    start = F.max(F.when(F.col("first"), F.col("line_number")))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("file_name", "chunk").agg(start.alias("last")).select("file_name", "chunk", F.max("last").over(earlier).alias("carry"))

    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_number")
    placed = (
        # A record is known to be one line if the next one starts in the same chunk.
        rows.withColumn("whole", F.col("first") & F.coalesce(F.lead("first").over(in_chunk), F.lit(False)))
        .withColumn("own", start.over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(chunks, ["file_name", "chunk"])
        .select("file_name", "line_number", "line", "whole", F.coalesce("own", "carry").alias("record_start"))
        .where("record_start IS NOT NULL")
    )
    single = placed.where("whole").select("file_name", "line_number", F.col("line").alias("record"), F.lit(1).alias("n_lines"))
    return single.unionByName(joined_lines(placed.where("NOT whole")))


def joined_lines(placed: DataFrame) -> DataFrame:
    """The lines of each record (``file_name, record_start``) in order, as one text."""
    return (
        placed.groupBy("file_name", "record_start")
        .agg(F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("parts"))
        .select(
            "file_name",
            F.col("record_start").alias("line_number"),
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"),
            F.size("parts").alias("n_lines"),
        )
    )


def is_header(text: Column, lines: DataFrame, number_col: str = "line_number", line_col: str = "line") -> Column:
    """Whether a text equals the first line of any file.

    The few distinct header texts come from a scalar subquery, so comparing
    with them never moves the lines themselves.
    """
    heads = lines.where(F.col(number_col) == 1).agg(F.collect_set(line_col)).scalar()
    return F.coalesce(F.array_contains(heads, text), F.lit(False))


def drop_header_rows(lines: DataFrame, number_col: str = "line_number", line_col: str = "line", header: str | None = None) -> DataFrame:
    """Every line except those equal to a header (line 1 of a file).

    With ``header`` given the comparison is against that text; otherwise the
    header texts come from the data.
    """
    if header is not None:
        return lines.where(F.col(line_col) != F.lit(header))
    return lines.where(~is_header(F.col(line_col), lines, number_col, line_col))


def export_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, record_start: str | None = LISTING_START) -> DataFrame:
    """Records of an export, without header records and blank lines."""
    records = records_from_lines(lines, chunk_lines=chunk_lines, record_start=record_start)
    return records.where((F.col("record") != "") & ~is_header(F.col("record"), lines))


def split_fields(record: Column | str) -> Column:
    """The raw (still quoted) fields of a record, in order."""
    r = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_WITH_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and ``""`` read as ``"``."""
    inner = F.regexp_extract(field, QUOTED_FIELD, 1)
    tail = F.regexp_extract(field, QUOTED_FIELD, 2)
    return F.when(field.rlike(QUOTED_FIELD), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(field)


def positional_fields(
    records: DataFrame,
    positions: dict[str, int] | None = None,
    keep: Iterable[str] = (),
    record_col: str = "record",
) -> DataFrame:
    """Pick fields by zero-based position, as exact text.

    Adds ``n_fields``; positions beyond the record's end give NULL. ``keep``
    names input columns to carry along.
    """
    pos = positions or {name: FIELD_POSITIONS[name] for name in COMPUTED_FIELDS}
    with_fields = records.select(*keep, split_fields(record_col).alias("_fields"))
    cols = [F.col(k) for k in keep] + [F.size("_fields").alias("n_fields")]
    cols += [unquote(F.get(F.col("_fields"), i)).alias(name) for name, i in pos.items()]
    return with_fields.select(*cols)


def csv_scan_positional(lines: DataFrame, min_fields: int = LISTING_FIELD_COUNT, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """The nine computed fields of every record with at least ``min_fields``
    fields, as text (``''`` for an empty field)."""
    fields = positional_fields(export_records(lines, chunk_lines))
    return fields.where(F.col("n_fields") >= min_fields).select(*COMPUTED_FIELDS)


def cast_numeric(fields: DataFrame) -> DataFrame:
    """Type positional text fields; unreadable numbers become NULL.

    Text fields turn ``''`` into NULL. Measures read as doubles (NaN
    allowed), days on market as bigint and year as int, each by an explicit
    grammar: sign, digits, fraction, exponent for numbers; sign and digits
    for integers. Overflowing integers are NULL.
    """
    def text(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c)).alias(c)

    return fields.select(
        text("city"),
        parse_integer("daysonmarket", "bigint").alias("daysonmarket"),
        text("description"),
        parse_double("engine_displacement").alias("engine_displacement"),
        parse_double("horsepower").alias("horsepower"),
        text("make_name"),
        text("model_name"),
        parse_double("price").alias("price"),
        parse_integer("year", "int").alias("year"),
    )


def record_checks(fields: DataFrame, min_fields: int = LISTING_FIELD_COUNT) -> DataFrame:
    """Adds the checks the line jobs apply to a record: enough fields, a
    finite price, and integer year and days on market."""
    return fields.withColumns(
        {
            "_long_enough": F.col("n_fields") >= min_fields,
            "_price_ok": parse_double("price", finite_only=True).isNotNull(),
            "_year_ok": parse_integer("year", "int").isNotNull(),
            "_days_ok": parse_integer("daysonmarket", "bigint").isNotNull(),
        }
    )
