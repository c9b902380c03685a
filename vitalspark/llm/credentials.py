"""Secrets in texts, with weak candidates reported only beside the parts that complete them.

Some findings stand alone: assigned passwords and tokens, access identifiers, long
hexadecimal strings. A bare 40-character key or a service address says little alone; each is
reported only if its scope, ``SCOPE`` characters around it, also holds its counterpart.
Everything is a DataFrame expression, window or join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?)://[A-Za-z0-9._:/@-]+"
#: Characters between a weak candidate and its counterpart at most.
SCOPE = 200
#: Items of an array that are worked on together.
BLOCK = 256
#: Shortest assigned value that counts.
VALUE_LENGTH = 8
KINDS = ("assign", "access", "hex", "key", "endpoint")
#: Findings that complete a weak candidate.
COUNTERPARTS = {"key": ("access",), "endpoint": ("assign", "access", "hex")}
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def scan(items: Column, zero: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The states that ``step`` goes through over an array, one for each item; ``kind`` is their type.

    Growing one long array would copy it for each item, so it grows in blocks.
    """
    none = F.array().cast(f"array<{kind}>")

    def of_block(done: Column, block: Column) -> Column:
        start = F.struct(done["last"].alias("last"), none.alias("states"))

        def add(state: Column, item: Column) -> Column:
            following = step(state["last"], item)
            return F.struct(following.alias("last"), F.concat(state["states"], F.array(following)).alias("states"))

        return F.aggregate(block, start, add, lambda own: F.struct(own["last"].alias("last"), F.concat(done["blocks"], F.array(own["states"])).alias("blocks")))

    start = F.struct(zero.cast(kind).alias("last"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
    return F.aggregate(in_blocks(items), start, of_block, lambda done: F.flatten(done["blocks"]))


def in_blocks(items: Column) -> Column:
    """The array cut into arrays of up to ``BLOCK`` items."""

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.slice(whole, i, BLOCK))

    return F.transform(F.array(items), cut)[0]  # by way of an array, so that the items are computed once


def matches(text: Column, pattern: str, kind: str, value_group: int = 0, shortest: int = 1) -> Column:
    """Leftmost matches as spans in characters, end exclusive, if the group's text is long enough.

    What lies between the matches gives their places.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length).alias("value"),
    )

    def placed(matched: Column) -> Column:
        ends = scan(matched, F.lit(0), lambda at, x: at + x["gap"] + F.coalesce(x["size"], F.lit(0)), "bigint")
        spans = F.zip_with(matched, ends, lambda x, end: F.when(x["value"] >= shortest, span(end - x["size"], end)))
        return F.filter(spans, F.isnotnull)

    def span(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))

    spans = F.transform(F.array(found), placed)[0]
    return F.coalesce(F.when(text.rlike(pattern), spans), F.array().cast(SPAN))


def strong_spans(text: Column) -> Column:
    """Findings that stand alone, by start and then by kind."""
    return F.array_sort(F.concat(matches(text, ASSIGN, "assign", 2, VALUE_LENGTH), matches(text, ACCESS, "access"), matches(text, HEX, "hex")))


def linked_spans(texts: DataFrame) -> DataFrame:
    """Weak candidates with a counterpart in their scope, for each text (``text_hash``, ``linked``).

    What counts is the gap between the two, however long they are; a counterpart that lies within
    the candidate, such as a checksum in an address, is part of it and doesn't count. Of all
    counterparts that begin before a candidate, the one that reaches furthest tells, and of all
    that end after it, the one that begins first. So a text full of findings makes no pairs.
    """
    weak = texts.filter(F.col("text").rlike(KEY) | F.col("text").rlike(ENDPOINT)).select(F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["text_hash"])
    parts = weak.select(
        "text_hash",
        F.explode(F.concat(strong_spans(F.col("text")), matches(F.col("text"), KEY, "key"), matches(F.col("text"), ENDPOINT, "endpoint"))).alias("part"),
    )
    concerns = {kind: [kind] if kind in COUNTERPARTS else [weak_kind for weak_kind, with_kinds in COUNTERPARTS.items() if kind in with_kinds] for kind in KINDS}
    by_kind = F.create_map(*[F.lit(x) for pair in concerns.items() for x in pair])
    placed = parts.select("text_hash", "part", "part.start", "part.end", F.explode(by_kind[F.col("part.kind")]).alias("kind"), F.col("part.kind").isin(*COUNTERPARTS).alias("candidate"))
    own = Window.partitionBy("text_hash", "kind")
    before = own.orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    after = own.orderBy("end").rangeBetween(1, Window.unboundedFollowing)
    reach = placed.withColumn("reach", F.max(F.when(~F.col("candidate"), F.col("end"))).over(before))
    near = reach.withColumn("next", F.min(F.when(~F.col("candidate"), F.col("start"))).over(after)).filter(
        F.col("candidate") & ((F.col("reach") >= F.col("start") - SCOPE) | (F.col("next") <= F.col("end") + SCOPE))
    )
    return near.groupBy("text_hash").agg(F.array_sort(F.collect_set("part")).alias("linked"))


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``strong_spans`` and ``spans``: the findings that stand alone, and all findings.

    A span has ``start`` and ``end`` (characters, end exclusive) and ``kind``. Null and empty
    texts have none; repeated rows are all kept; columns of these names are replaced.
    """
    docs = docs.drop("strong_spans", "spans")
    whole = F.coalesce(F.col(text), F.lit(""))
    linked = linked_spans(docs.select(whole.alias("text")))
    marked = docs.select("*", strong_spans(whole).alias("strong_spans"), F.xxhash64(whole).alias("__text_hash"))
    joined = marked.join(linked.withColumnRenamed("text_hash", "__text_hash").withColumnRenamed("linked", "__linked"), "__text_hash", "left")
    both = F.array_sort(F.concat("strong_spans", F.coalesce("__linked", F.array().cast(SPAN))))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], "strong_spans", both.alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced together."""

    def kept(own: Column) -> Column:
        """What lies before, between and after the spans, as begin and end."""
        reach = scan(own, F.lit(0), lambda at, s: F.greatest(at, s["end"]), "bigint")
        gaps = F.transform(F.array(reach), lambda r: F.zip_with(F.concat(F.array(F.lit(0).cast("bigint")), r), F.concat(F.transform(own, lambda s: s["start"]), F.array(F.length(text).cast("bigint"))), lambda a, b: F.struct(a.alias("begin"), b.alias("end"))))[0]
        return F.filter(gaps, lambda g: g["begin"] <= g["end"])

    def cut(whole: Column, begin: Column, end: Column) -> Column:
        return F.substring(whole, (begin + 1).cast("int"), (end - begin).cast("int"))

    def pieces(block: Column) -> Column:
        """A block's pieces, taken from its own part of the text, as each search for a place begins at the front."""
        first, last = block[0]["begin"], F.element_at(block, -1)["end"]
        return F.transform(F.array(cut(text, first, last)), lambda part: F.transform(block, lambda g: cut(part, g["begin"] - first, g["end"] - first)))[0]

    whole = F.flatten(F.transform(in_blocks(F.transform(F.array(spans), kept)[0]), pieces))
    return F.when(F.size(spans) > 0, F.array_join(whole, mark)).otherwise(text)


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
