"""Personal data: fixed formats, and identifiers found by their context.

Everything is DataFrame expressions. Fixed formats (e-mail and IP addresses,
payment cards, phone numbers) are the seeds. The word before a seed is a
lexical pattern; patterns and the identifiers that follow them form a graph on
which confidence spreads: a pattern needs several known identifiers and must
seldom come before ordinary words, and what it brings is known to the others.
Confident patterns find identifiers which no fixed format covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

# Kind, pattern, and a character every match holds. Possessive quantifiers and
# the guards in front only save retries inside a run of characters (\G: right
# after the last match); they find the same matches.
FORMATS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", ""),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
# A word without digits, then an identifier: an account number that begins with a
# country code, a number in one or more groups, or a name with a digit, _ or @.
IN_CONTEXT = (
    r"(?<!\S)[^\s0-9]++\s++(?:"
    r"[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}+(?:\x20?[0-9A-Z]{1,3})?+(?![0-9A-Za-z])"
    r"|[+(]?[0-9][0-9A-Za-z().-]*+(?:\x20[0-9(][0-9().-]*+)*+"
    r"|(?=[A-Za-z.+-]++[0-9_@])[A-Za-z][0-9A-Za-z@._+-]*+)"
)
#: Numbers that may pass as a card or an IP address by chance.
LOOKALIKE = r"^(?:(?:[\x20-]?[0-9]){13,19}|[0-9]+(?:\.[0-9]+)+)$"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def located(kind: str, pattern: str, holds: str = "") -> Column:
    """Matches of a pattern in ``text`` as spans in code points. The pieces
    between matches give the positions."""
    quoted = pattern.replace("\\", "\\\\")
    text = f"if(contains(text, '{holds}'), text, '')"
    return F.expr(f"""
        aggregate(
          arrays_zip(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1)),
          named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
          (a, x) -> named_struct(
            'at', a.at + length(x.`1`) + coalesce(length(x.`0`), 0),
            'found', if(x.`0` is null, a.found, concat(a.found, array(named_struct(
              'kind', '{kind}', 'start', a.at + length(x.`1`), 'end', a.at + length(x.`1`) + length(x.`0`), 'value', x.`0`))))),
          a -> a.found)""")


def valid(span: Column) -> Column:
    """Whether a match also passes its kind's number rules."""
    kind, value = span["kind"], span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        (kind == "email")
        | ((kind == "ip") & value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        | ((kind == "card") & F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        | ((kind == "phone") & F.length(digits).between(9, 15))
    )


def plain_word(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"[^\p{L}]", ""))


def confident_contexts(edges: DataFrame, words: DataFrame, rounds: int = 3, share: float = 0.1, support: float = 3, chance: float = 0.2) -> DataFrame:
    """Contexts that bring identifiers rather than ordinary words.

    ``edges`` has context, value, seed (whether the value is a known one) and n;
    ``words`` has context and how often it occurs at all. An identifier must
    follow in at least ``share`` of these cases. Among the different identifiers
    there must be ``support`` known ones, beyond those that ``chance`` allows
    among look-alikes. What a confident context brings counts half in the next
    round.
    """
    often = edges.groupBy("context").agg(F.sum("n").alias("followed"), F.max("seed").alias("any")).where("any")
    often = often.join(words, "context").where(F.col("followed") >= share * F.col("occurs")).select("context")
    edges = edges.join(often, "context", "left_semi").withColumn("score", F.col("seed").cast("double")).checkpoint()  # the words are counted once
    doubt = chance * F.col("value").rlike(LOOKALIKE).cast("double")
    for left in range(rounds, 0, -1):
        contexts = edges.groupBy("context").agg(F.sum(F.col("score") - doubt).alias("known")).where(F.col("known") >= support).select("context")
        if left > 1:
            brought = edges.join(contexts, "context", "left_semi").select("value", F.lit(0.5).alias("spread")).distinct()
            score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("spread", F.lit(0.0)))
            edges = edges.join(brought, "value", "left").withColumn("score", score).drop("spread")
    return contexts


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: doc_id, text_hash, base and added.

    ``base`` holds the spans of the fixed formats, by kind and start; ``added``
    those of kind ``id`` that a confident context brings and no format covers.
    Null and empty texts have no spans; repeated rows give repeated results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    scanned = (
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.concat(*(F.filter(located(*fmt), valid) for fmt in FORMATS)).alias("base"),
            F.filter(located("id", IN_CONTEXT), lambda s: F.length(F.regexp_replace(F.regexp_replace(s["value"], r"^\S+\s+", ""), "[^0-9A-Za-z]", "")) >= 6).alias("seen"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        # Spans only, no texts: the graph is worked on without reading the corpus again.
        .checkpoint()
    )
    hit = F.col("s.value")
    value = F.regexp_extract(hit, r"^\S+\s+(.*?)[.)(-]*$", 1)
    start = F.col("s.end") - F.length(F.regexp_extract(hit, r"^\S+\s+(.*)$", 1))
    found = (
        scanned.select("row", "base", F.explode("seen").alias("s"))
        .select(
            "row", "base",
            plain_word(F.regexp_extract(hit, r"^(\S+)", 1)).alias("context"),
            value.alias("value"), start.alias("start"), (start + F.length(value)).alias("end"),
        )
        .where("context != ''")
        .withColumn("seed", F.expr("exists(base, b -> b.start < end and b.end > start)"))
        .drop("base")
    )
    edges = found.groupBy("context", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    words = (
        texts.select(F.explode(F.split("text", r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        .groupBy(plain_word(F.col("word")).alias("context")).agg(F.sum("n").alias("occurs"))
    )
    added = (
        found.where(~F.col("seed"))
        .join(confident_contexts(edges, words), "context", "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit("id").alias("kind"), "start", "end", "value"))).alias("added"))
    )
    return scanned.join(added, "row", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("added", F.expr(f"cast(array() as array<{SPAN}>)")).alias("added")
    )


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind in
    angle brackets, such as ``<email>``. Where spans overlap, the one that
    starts first (then the longer) stands for all. Other columns stay."""
    found = (
        find_personal_data(docs, id_col, text_col)
        .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.concat("base", "added").alias("__spans"))
        .where(F.size("__spans") > 0)
        .dropDuplicates(["__id", "__hash"])
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")
    ordered = "array_sort(__spans, (a, b) -> case when a.start != b.start then a.start - b.start else b.end - a.end end)"
    cut = F.expr(f"""
        aggregate({ordered}, named_struct('at', 0, 'parts', cast(array() as array<string>)),
          (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'parts', a.parts), named_struct('at', s.end, 'parts',
            concat(a.parts, array(substring(`{text_col}`, a.at + 1, s.start - a.at), concat('<', s.kind, '>'))))),
          a -> concat(array_join(a.parts, ''), substring(`{text_col}`, a.at + 1)))""")
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(cut)).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and the spans as text and digest."""
    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in FORMATS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("concat(base, added)").alias("spans")
    )
