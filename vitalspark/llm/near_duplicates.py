"""Groups of near-duplicate texts: a MinHash LSH forest finds candidates, exact similarity decides.

Every distinct text has a signature in each of ``TREES`` prefix tries. Texts that share a
prefix in any trie meet in one cluster; the prefix is shortened until pairs at the wanted
similarity share one with the target probability. Within clusters the shingle sets of all
pairs are compared exactly, in blocks that bound what a task holds; only counts and a
spanning forest of links leave a block, so large groups make no lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import SPACED, map_batches, mixed, owners, slices, strings, words
from vitalspark.session import scratch_path

SHINGLE = 5
SIMILARITY = 0.8
TREES, DEPTH = 16, 8
RECALL = 0.995
#: Text that one block of a cluster holds.
BLOCK_CHARS = 1 << 20
#: What a text counts for beside its own characters, as every pair of a block's texts takes memory.
TEXT_CHARS = 256


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """Shortens prefixes from the full depth until similar texts share one often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes in a row, and where each text's begin.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, at = words(texts, SPACED)
    if not len(hashes):
        return hashes, at
    counts = np.diff(at)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    place = np.arange(len(hashes)) - np.repeat(at[:-1], counts)
    left = np.repeat(counts, counts) - place
    for i in range(size):
        inside = np.flatnonzero(left > i)
        rolled[inside] = mixed(rolled[inside] * np.uint64(3) + hashes[inside + i])
    whole = (left >= size) | (place == 0)
    owner, rolled = owners(at)[whole], rolled[whole]
    order = np.lexsort((rolled, owner))
    owner, rolled = owner[order], rolled[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (2, TREES * DEPTH, 1), dtype=np.uint32)


def branches(rolled: np.ndarray, length: int) -> np.ndarray:
    """The node that a set of shingles reaches in each trie by a prefix of the given length."""
    low = (rolled >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), 4096):
        np.minimum(smallest, (low[start : start + 4096] * (_FACTORS[0] * 2 + 1) + _FACTORS[1]).min(axis=1), out=smallest)
    node = np.arange(TREES, dtype=np.uint64)
    for column in smallest.reshape(TREES, DEPTH).T[:length]:
        node = mixed(node * np.uint64(3) + column)
    return node.view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``words`` (a digest of the shingle set) and ``nodes`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rolled, at = shingles(texts)
                sets = [rolled[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                same = np.array([[s.sum(), mixed(s).sum()] for s in sets], dtype=np.uint64).reshape(-1, 2)
                nodes = pa.array([branches(s, length) if len(s) else None for s in sets], pa.list_(pa.int64()))
                digest = pa.array(mixed(same[:, 0] * np.uint64(3) + same[:, 1]).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), digest, nodes], names=["id", "words", "nodes"])

    return map_batches(docs, run, "id bigint, words bigint, nodes array<bigint>")


def components(edges: DataFrame, name: str) -> DataFrame:
    """The smallest id that each id is linked with over any number of edges (``a``, ``b``): ``id``, ``root``.

    Each round links every id's larger neighbours, then its smaller ones, to the smallest;
    rounds end once all edges point at roots. Edges are written anew each round.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, name)

    def written(df: DataFrame, step: str) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "0")
    before, turn = None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a <> b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(nearest.select("a", F.col("least").alias("b")))
        turn += 1
        edges = written(small.filter("a <> b").distinct(), str(turn))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def linked(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts (by place) of two blocks whose shingle sets are similar enough, exactly.

    Shingles of only one text can't be shared and are left out; the others' incidences are
    multiplied, some at a time.
    """
    (rolled, at), (other, other_at) = left, right
    shared = np.zeros((len(at) - 1, len(other_at) - 1), dtype=np.float32)
    common = np.intersect1d(rolled, other)
    if left is right:
        common = np.unique(rolled)[np.unique(rolled, return_counts=True)[1] > 1]
    step = max(256, (8 << 20) // max(1, sum(shared.shape)))

    def places(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
        there = common[column] == values if len(common) else np.zeros(len(values), bool)
        order = np.argsort(column[there], kind="stable")
        return column[there][order], owners(begins)[there][order]

    sides = places(rolled, at), places(other, other_at)
    for start in range(0, len(common), step):
        blocks = []
        for (column, row), n in zip(sides, shared.shape, strict=True):
            a, b = np.searchsorted(column, [start, start + step])
            block = np.zeros((n, min(step, len(common) - start)), dtype=np.float32)
            block[row[a:b], column[a:b] - start] = 1
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    union = np.diff(at)[:, None] + np.diff(other_at)[None, :] - shared
    close = (shared >= similarity * union - 1e-6) & (shared > 0)
    a, b = np.nonzero(np.triu(close, 1) if left is right else close)
    return a, b


def forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Places in a list of pairs that already link all that the whole list links."""
    root = list(range(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    kept = []
    for k, (i, j) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        if (i := top(i)) != (j := top(j)):
            root[j] = i
            kept.append(k)
    return kept


def compare(similarity: float):
    """Links within one block of a cluster or between two: ``a``, ``b``, and each text's number of similar rows."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        within = rows["x"].iloc[0] == rows["y"].iloc[0]
        first, second = rows[rows["side"] == 0], rows[rows["side"] == int(not within)]
        ids, copies = first["id"].to_numpy(), first["copies"].to_numpy()
        other, other_copies = second["id"].to_numpy(), second["copies"].to_numpy()
        left = shingles(strings(pa.array(first["text"], pa.string())))
        a, b = linked(left, left if within else shingles(strings(pa.array(second["text"], pa.string()))), similarity)
        kept = forest(a, b + (0 if within else len(ids)), len(ids) + len(other))
        counts = pd.DataFrame({"a": [*ids, *other], "n": [*np.bincount(a, other_copies[b], len(ids)), *np.bincount(b, copies[a], len(other))]})
        counts = counts[counts["n"] > 0]
        return pd.concat([counts.assign(b=counts["a"]), pd.DataFrame({"a": ids[a[kept]], "b": other[b[kept]], "n": 0})])[["a", "b", "n"]].astype("int64")

    return run


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, ``class_id`` (the class's smallest key) and ``n_links``.

    Two documents are linked if their sets of five-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``similarity``; classes join all that links connect, and
    ``n_links`` counts a document's links, copies included. Texts with the same words are
    copies; texts without words, null ones too, are copies of each other. Keys are integers;
    rows that repeat a key count as copies, and rows without one are left out.
    """
    spark, length = docs.sparkSession, prefix_length(similarity)
    folder = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).filter("id is not null")
    signatures(rows, length).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    members = signed.select("id", "words")
    firsts = signed.groupBy("words").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("nodes").alias("nodes"))
    firsts.write.parquet(f"{folder}/distinct")
    firsts = spark.read.parquet(f"{folder}/distinct")
    nodes = firsts.select("first", F.explode("nodes").alias("node"))
    meeting = nodes.groupBy("node").agg(F.min("first").alias("b"), F.count("*").alias("n")).filter("n > 1")
    clusters = components(nodes.join(meeting, "node").select(F.col("first").alias("a"), "b"), "clusters")
    clustered = clusters.unionAll(clusters.select(F.col("root").alias("id"), "root").distinct())
    texts = clustered.join(firsts.select(F.col("first").alias("id"), "copies"), "id").join(rows.dropDuplicates(["id"]), "id")
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    blocks = texts.groupBy("root").agg(F.ceil(F.sum(F.length("text") + TEXT_CHARS) / BLOCK_CHARS).alias("blocks"))
    placed = texts.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    # Every block meets itself and each other block once.
    paired = placed.select(
        "root", "id", "copies", "text", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    ).select("root", "id", "copies", "text", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"))
    spark.sparkContext.environment.setdefault("PYTHONPATH", __file__.rsplit("/", 3)[0])
    paired.repartition("root", "x", "y").groupBy("root", "x", "y").applyInPandas(compare(similarity), "a bigint, b bigint, n bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = components(links.filter("a <> b").select("a", "b"), "classes")
    degrees = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    judged = firsts.join(degrees, "first", "left").join(classes.withColumnRenamed("id", "first"), "first", "left")
    judged = judged.select("words", F.coalesce("root", "first").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.join(judged, "words").select(F.col("id").alias(key), "class_id", "n_links")
