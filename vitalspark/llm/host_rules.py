"""Rules for a text's quality, and verdicts on whole hosts from how often their texts fail them.

A host's failure rate is shrunk towards the overall rate by a beta prior fitted to all
hosts, so that a host with few texts isn't judged by them alone. DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import scratch_path

MIN_WORDS = 50
#: Share of words in repeated three-word windows above which a text fails.
MAX_REPEATED_PERCENT = 50
#: Hosts with a higher shrunk failure rate are rejected whole.
MAX_HOST_RATE = 0.8
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts named in ``FEATURES`` for each whole text; a null text has none of anything."""
    docs = docs.drop(*FEATURES)
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    split = docs.select(
        "*",
        F.array_remove(F.split(whole, r"[\t-\r ]+"), "").alias("__words"),
        lines.alias("__lines"),
        (F.size(F.split(whole, r"[#*$%&|<>]", -1)) - 1).cast("bigint").alias("n_symbols"),
    )
    counted = split.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        "n_symbols",
        F.size("__words").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(
            F.size("__words") > 3,
            F.transform(F.slice("__words", 1, F.size("__words") - 2), lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))),
        ).alias("__windows"),
    )
    # Equal windows stand side by side once sorted; their places tell which words they cover.
    repeated = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(F.transform("__windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    ordered = counted.select("*", repeated.alias("__sorted")).drop("__windows")
    twice = F.array_sort(
        F.transform(
            F.filter("__sorted", lambda s, i: (s["w"] == F.get("__sorted", i + 1)["w"]) | (s["w"] == F.get("__sorted", i - 1)["w"])),
            lambda s: s["i"],
        )
    )
    placed = ordered.select("*", twice.alias("__twice")).drop("__sorted")
    covered = F.aggregate(
        "__twice",
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda state, i: F.struct(i.alias("last"), (state["n"] + F.least(F.lit(3), i - state["last"])).alias("n")),
    )["n"]
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], *FEATURES[:4], F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``keep``, the counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or too many of them repeat in windows.
    ``kept``: it didn't fail, and its host's shrunk failure rate is at most ``MAX_HOST_RATE``.
    Documents without a host share one. The counts are written once to the shared scratch
    folder, as both the hosts' rates and the verdicts need them.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    clean = docs.select(*keep, F.col(host).alias("__host"), F.col(text).alias("__text"))
    counted = with_features(clean, "__text").drop("__text").withColumn("base_failed", failed)
    path = scratch_path(docs.sparkSession, "host-rules")
    counted.write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    hosts = counted.groupBy("__host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * rate * rate) / F.sum("n")).alias("square"),
        F.count("*").alias("hosts"),
        F.sum("n").alias("n"),
    ).first()
    mean, strength = prior.mean or 0.0, 1.0
    if prior.n:
        # What the rates vary by beyond chance tells how alike the hosts are.
        spread = prior.square - mean**2 - mean * (1 - mean) * prior.hosts / prior.n
        strength = max(1.0, mean * (1 - mean) / spread - 1) if spread > 1e-9 else float(prior.n)
    shrunk = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    verdicts = hosts.select(F.col("__host").alias("__judged"), shrunk.alias("host_failure_rate"))
    return counted.join(verdicts, F.col("__host").eqNullSafe(F.col("__judged")), "left").select(
        *keep, *FEATURES, "base_failed", (~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_RATE)).alias("kept"), "host_failure_rate"
    )
