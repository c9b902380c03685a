"""How many tokens a corpus has under any context limit, from one exact histogram of lengths."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import map_batches, slices
from vitalspark.llm.byte_pairs import encoder, read_ranks

#: How the vocabulary files split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of this length is encoded by ``byte_pairs``, as ``tiktoken`` fails on far longer runs.
LONG_SPACE = 100_000
#: Lengths summed up together before their sums are summed.
SPAN = 1024


def library_encoding(vocabulary: list[bytes]) -> Callable[[str], list[int]]:
    """Encodes a text by a vocabulary, whatever white space it holds."""
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={token: i for i, token in enumerate(vocabulary)}, special_tokens={})
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return encoder("long white space", vocabulary).encode([text])[0].tolist()
        return encoding.encode_ordinary(text)

    return encode


def encoded_lengths(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``length``: each whole text's tokens by the vocabulary at ``path``; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoding(shared.value)
        for batch in batches:
            for _, texts in slices(batch, text):
                yield pa.RecordBatch.from_pydict({"length": pa.array([len(encode(t.as_py())) for t in texts], pa.int64())})

    return map_batches(docs.select(text), run, "length bigint")


def context_totals(lengths: DataFrame, length: str = "length") -> DataFrame:
    """One row for each length that occurs, answering what a context of that many tokens holds.

    - ``n_docs``: texts of this length; ``n_tokens``: their tokens
    - ``n_fitting``, ``fitting_share``: texts of at most this length, and their share (so the
      first row with a share of 0.5 or more has the median)
    - ``kept_tokens``: what is left of all texts if each is cut to this length
    - ``cut_tokens``: what is lost by that

    Null lengths are left out; an empty table gives no rows. Sums run within spans of lengths
    and then over the spans (at most ``SPAN`` lengths each), so no task sorts every length.
    """
    span = F.floor(F.col("length") / SPAN)
    counts = lengths.select(F.col(length).cast("bigint").alias("length")).filter("length is not null").groupBy("length").agg(F.count("*").alias("n_docs"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = (
        counts.groupBy(span.alias("span"))
        .agg(F.sum("n_docs").alias("d"), F.sum(F.col("length") * F.col("n_docs")).alias("t"), F.collect_list(F.struct("length", "n_docs")).alias("lengths"))
        .select(
            "span",
            "lengths",
            F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(everything).alias("all_docs"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("n_docs")
    summed = spans.select("*", F.inline("lengths")).withColumns(
        {
            "longer_docs": F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
            "longer_tokens": F.col("later_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0)),
        }
    )
    cut = F.col("longer_tokens") - F.col("length") * F.col("longer_docs")
    fitting = F.col("all_docs") - F.col("longer_docs")
    return summed.select(
        "length",
        "n_docs",
        tokens.alias("n_tokens"),
        fitting.alias("n_fitting"),
        (fitting / F.col("all_docs")).alias("fitting_share"),
        (F.col("all_tokens") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"),
    )


def at_limits(totals: DataFrame, limits: list[int]) -> DataFrame:
    """What contexts of any given lengths hold, from the rows of ``context_totals``: ``n_fitting`` texts
    and ``kept_tokens`` for each ``context``. Between two lengths that occur, every longer text
    adds a token for each step. An empty table gives zeros."""
    everything = totals.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n"), *[
        F.max_by(F.struct("length", "n_fitting", "kept_tokens"), F.when(F.col("length") <= limit, F.col("length"))).alias(f"at_{i}") for i, limit in enumerate(limits)
    ])

    def held(i: int, limit: int) -> Column:
        below = F.coalesce(f"at_{i}", F.struct(F.lit(0).cast("bigint").alias("length"), F.lit(0).cast("bigint").alias("n_fitting"), F.lit(0).cast("bigint").alias("kept_tokens")))
        kept = below["kept_tokens"] + (F.lit(limit) - below["length"]) * (F.col("n") - below["n_fitting"])
        return F.struct(F.lit(limit).cast("bigint").alias("context"), below["n_fitting"].alias("n_fitting"), kept.cast("bigint").alias("kept_tokens"))

    return everything.select(F.inline(F.array(*[held(i, limit) for i, limit in enumerate(limits)])))
