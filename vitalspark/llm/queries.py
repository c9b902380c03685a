"""The corpus jobs over a folder of ``<table>.parquet`` tables.

Each takes ``(spark, folder)`` and returns one row per document (or page, or length) with
counts and digests of what its operator finds, so that runs can be compared without texts.
Vocabularies lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import (
    alignment,
    byte_pairs,
    credentials,
    decontamination,
    host_rules,
    language_model,
    near_duplicates,
    packing,
    site_quality,
    token_lengths,
    training_order,
    web_archives,
)
from vitalspark.session import scratch_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: A vocabulary for packing, and the id that ends a document.
WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 1
#: Two vocabularies to align.
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What a context of each length holds of the corpus: fitting texts, kept and cut tokens."""
    return token_lengths.context_totals(token_lengths.encoded_lengths(table(spark, folder, "documents"), vocabulary()))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, with weak candidates only beside their counterparts."""
    found = credentials.find_credentials(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, digest(credentials.described(F.col("strong_spans"))).alias("base_sha256"), credentials.described(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    encoded = byte_pairs.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary(), decoded="decoded")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), digest(listed).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of benchmark items."""
    marked = decontamination.mark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        digest(F.array_join(F.array_sort("hit_items"), ",")).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it and its host pass."""
    return host_rules.judge(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is worth keeping by its own words and its site's record."""
    judged = site_quality.judge(table(spark, folder, "documents").select("doc_id", "text", "source", "lang"), table(spark, folder, "labels"))
    return judged.select("doc_id", "junk_probability", "site_rate", "section_rate", "posterior", "kept")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and how many it is linked with."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a model of the others; one in seven is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score(docs.withColumn("held_out", held_out), ~F.col("held_out"), keep=("doc_id", "held_out"))


def shuffled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies once its token ids, two bytes each, are written in training order.

    The ids are kept in the scratch folder, as their number must be known before they are dealt out.
    """
    encoded = scratch_path(spark, "token-ids")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    training_order.token_bytes(docs, vocabulary()).select("doc_id", "tokens").write.option("compression", "zstd").parquet(encoded)
    return training_order.write_in_order(spark.read.parquet(encoded), scratch_path(spark, "shards"), key=20240101)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as read back from the archives that it was written to."""
    paths = web_archives.write_archives(table(spark, folder, "pages"), scratch_path(spark, "archives"))
    read = web_archives.read_records(web_archives.locate_records(paths))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    revisit = F.col("record_type") == "revisit"
    return read.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence each piece of each document lies in, and a checksum of its ids there."""
    sequences = packing.packed_sequences(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY), END_ID)

    def own_ids(piece: Column) -> Column:
        return F.substring("tokens", (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))

    pieces = F.transform("pieces", lambda p: p.withField("ids_crc32", F.crc32(own_ids(p))))
    return sequences.select("sequence_id", F.inline(pieces)).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def vocabulary_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens that two vocabularies make of each document answer to each other."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.aligned_tokens(docs, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_VOCABULARY), groups=None)
    return alignment.agreement(aligned.drop("text")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
