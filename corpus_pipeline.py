"""Cleaning a corpus for training: each stage works on the documents that the one before kept.

Stages take ``(spark, docs, folder)``; ``run`` writes each result as Parquet to the shared
scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import byte_pairs, credentials, decontamination, near_duplicates, site_quality
from vitalspark.llm.queries import table, vocabulary
from vitalspark.session import scratch_path


#: Columns that the operators read; the others wait under names of their own.
READ = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """Documents whose further columns no operator can mistake for its own."""
    return docs.withColumnsRenamed({c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in READ})


def restored(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their names again."""
    return judged.select([F.col(c if c in READ else f"__own_{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier and their site's record speak for."""
    return restored(site_quality.judge(set_aside(docs), table(spark, folder, "labels")).filter("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-duplicates, and once if its row repeats.

    Documents without a ``doc_id`` can't be compared and are all kept.
    """
    classes = near_duplicates.near_duplicates(docs)
    firsts = classes.filter("doc_id = class_id").select("doc_id").distinct()
    apart = set_aside(docs)
    kept = apart.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return restored(kept.unionByName(apart.filter("doc_id is null")), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages in a twentieth of their words or more."""
    marked = decontamination.mark_passages(set_aside(docs), table(spark, folder, "benchmark"))
    return restored(marked.filter(~decontamination.contaminated()), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    found = credentials.find_credentials(set_aside(docs))
    redacted = restored(found.withColumn("text", credentials.redacted(F.col("text"), F.col("spans"))), docs)
    return redacted.withColumns({c: F.length("text").cast("bigint") for c in docs.columns if c == "n_chars"})


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; none for null and empty texts. Other columns than these are left out."""
    return byte_pairs.encode(docs.select(*READ), vocabulary()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token ids, cleaned by all stages."""
    docs = table(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{step}")
        docs = spark.read.parquet(f"{out}/{step}")
    return docs
