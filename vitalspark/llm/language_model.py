"""Scoring texts by a word-pair model with deleted interpolation.

A token's probability mixes its relative frequency after the word before, its overall
frequency and a uniform share. The mixture depends on how often the word before was seen;
its weights are learned by expectation-maximisation on counts from which each token has been
deleted in turn, so no text vouches for itself.

Tokens travel in packed arrays to their word's partition, or to that of the word before if
that one is rare: there all that follows it meets, which gives its count. Frequent words are
known everywhere and spread by the word before them, so that no word fills a partition. If
both words are rare, the token's count comes from a table of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import map_batches, mixed, slices, words
from vitalspark.session import scratch_path

#: Frequent words, whose counts every worker has; results don't depend on their number.
CONTEXTS = 60_000
#: Tokens packed together, and so are the sums of the texts that they come from.
PACKED_TOKENS = 2_000_000
#: Characters of text per partition: a task holds its partition's tokens, so their number must not grow with the corpus.
PARTITION_CHARS = 16_000_000
#: Tokens looked up or hashed at once, so that steps in between take little memory.
STEP = 1 << 17
END = np.uint64(1)
START, RARE = 0, 1
LEVELS = 32
_PACKED = "partition int, pack bigint, n_tokens int, n_words int, n_docs int, n_rare int, words binary, counts binary, other binary, rare binary, doc binary, docs binary"
_SUMS = ("n_tokens", "n_known", "copies", "base_score", "score")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text with an end token, and where each text's begin."""
    hashes, at = words(texts)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of many texts: hashes, each one's text, and the texts' keys and whether they train."""
    held, size = [], 0
    for batch in batches:
        for part, texts in slices(batch, "text"):
            hashes, at = tokens(texts)
            held.append((hashes, np.diff(at), *(part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("key", "train"))))
            size += len(hashes)
            if size >= PACKED_TOKENS:
                yield joined(held)
                held, size = [], 0
    if held:
        yield joined(held)


def joined(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, lengths, keys, train = (np.concatenate(c) for c in zip(*held, strict=True))
    return hashes, np.repeat(np.arange(len(keys), dtype=np.int32), lengths), keys, train.astype(bool)


class Counts:
    """What the training tokens sum up to: ``n`` tokens, ``distinct`` words, and the frequent ones' counts."""

    def __init__(self, n: int, distinct: int, n_docs: int, frequent: list[tuple[int, int]]):
        pairs = np.array(frequent, dtype=np.int64).reshape(-1, 2)
        keys = pairs[:, 0].copy().view(np.uint64)
        order = np.argsort(keys)
        self.n, self.distinct, self.keys, self.counts = n, distinct, keys[order], pairs[order, 1]
        self.by_place = np.concatenate([[n_docs, 0], self.counts])

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """A word's number: from 2 for frequent ones, else ``RARE``."""
        found = np.full(len(hashes), RARE, dtype=np.int32)
        for start in range(0, len(hashes) if len(self.keys) else 0, STEP):
            own = hashes[start : start + STEP]
            place = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
            found[start : start + STEP] = np.where(self.keys[place] == own, place + 2, RARE)
        return found


def count_words(rows: DataFrame, contexts: int) -> tuple[Counts, DataFrame]:
    """Counts over the training texts (``train``), and the table of all words (``word``, ``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner, _, train in packs(batches):
            word, n = np.unique(hashes[train[owner]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    path = scratch_path(rows.sparkSession, "word-counts")
    map_batches(rows, run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    table = rows.sparkSession.read.parquet(path)
    total = table.agg(F.count("*").alias("distinct"), F.sum("n").alias("n"), F.sum(F.when(F.col("word") == int(END), F.col("n"))).alias("docs")).first()
    frequent = [(r.word, r.n) for r in table.orderBy(F.desc("n"), "word").limit(contexts).collect()]
    return Counts(total["n"] or 0, total["distinct"], total["docs"] or 0, frequent), table


def packed(array: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(array), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind) if n else np.zeros(0, kind)


def home(words: np.ndarray, salt: np.ndarray | int, partitions: int) -> np.ndarray:
    salt = np.broadcast_to(salt, words.shape)
    found = np.empty(len(words), dtype=np.int32)
    for start in range(0, len(words), STEP):
        own = slice(start, start + STEP)
        found[own] = mixed(words[own] + mixed(salt[own].astype(np.uint64))) % np.uint64(partitions)
    return found


def placed(hashes: np.ndarray, owner: np.ndarray, known: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, and the numbers of both; a text's first token has ``START`` before it."""
    place = known.place(hashes)
    before = np.roll(place, 1)
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = START
    return np.roll(hashes, 1), place, before


def rare_counts(rows: DataFrame, counts, table: DataFrame, partitions: int) -> DataFrame:
    """Counts of rare words for the partitions of the rare words that they follow, as packed rows."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner, _, _ in packs(batches):
            previous, place, before = placed(hashes, owner, counts.value)
            both = (place == RARE) & (before == RARE)
            word, target = hashes[both], home(previous[both], 0, partitions)
            order = np.lexsort((target, word))
            word, target = word[order], target[order]
            new = (np.diff(word, prepend=~word[:1]) != 0) | (np.diff(target, prepend=-1) != 0)
            yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), pa.array(target[new], pa.int32())], names=["word", "partition"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in batches:
            target, word, n = (held.column(c).to_numpy(zero_copy_only=False) for c in ("partition", "word", "n"))
            order = np.lexsort((word, target))
            target, word, n = target[order], word[order], n[order]
            bounds = [*np.flatnonzero(np.diff(target, prepend=-1)), len(target)]
            rows = [(int(target[a]), b - a, packed(word[a:b]), packed(n[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["partition", "n_words", "words", "counts"])

    path = scratch_path(rows.sparkSession, "rare-counts")
    asked = map_batches(rows, ask, "word bigint, partition int").join(table, "word")
    map_batches(asked, answer, "partition int, n_words int, words binary, counts binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def dealt(rows: DataFrame, counts, rare: DataFrame, partitions: int, with_docs: bool) -> DataFrame:
    """Tokens in packed arrays at their partition; without documents, of the training texts only.

    Tokens are grouped by the word whose partition it is; ``other`` has the numbers of the
    other words and ``rare`` the hashes of those that are rare. Groups of what follows a word
    have negative ``counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _PACKED.split(", ")]
        kinds = [pa.int32(), pa.int64()] + [pa.int32()] * 4 + [pa.binary()] * 6
        for hashes, owner, keys, train in packs(batches):
            previous, place, before = placed(hashes, owner, counts.value)
            docs, doc = np.unique(keys, return_inverse=True)
            pack = int(mixed(mixed(docs.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0])
            if not with_docs:
                used = train[owner]
                hashes, previous, place, before, owner = hashes[used], previous[used], place[used], before[used], owner[used]
            follows = before == RARE
            word, partner = np.where(follows, previous, hashes), np.where(follows, hashes, previous)
            other = np.where(follows, place, before)
            target = home(word, np.where(follows | (place == RARE), 0, before + 1), partitions)
            order = np.lexsort((other, follows, word, target))
            word, partner, other, follows, target = word[order], partner[order], other[order].astype(np.uint16), follows[order], target[order]
            own_doc = (doc * 2 + train)[owner[order]].astype(np.int32)
            bounds = np.searchsorted(target, np.arange(partitions + 1))
            out = []
            for p in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[p], bounds[p + 1])
                begins = np.flatnonzero((np.diff(word[own], prepend=~word[own][:1]) != 0) | np.diff(follows[own], prepend=follows[own][:1]))
                sizes = np.diff(begins, append=bounds[p + 1] - bounds[p]).astype(np.int32)
                sizes[follows[own][begins]] *= -1
                far = partner[own][other[own] == RARE]
                out.append((int(p), pack, len(word[own]), len(begins), len(docs), len(far), packed(word[own][begins]), packed(sizes), packed(other[own]), packed(far), packed(own_doc[own]) if with_docs else None, None))
            if out and with_docs:  # the texts' keys travel once
                out[0] = (*out[0][:-1], packed(docs))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return map_batches(rows, run, _PACKED).unionByName(rare, allowMissingColumns=True).repartitionById(partitions, F.col("partition"))


def measured(rows: list[dict], answers: list[dict], known: Counts, train: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Training counts of each token of a partition, of the word before it and of the pair, and whether it ends a text."""
    distinct, place = np.unique(np.concatenate([unpacked(r["words"], r["n_words"], np.uint64) for r in rows]), return_inverse=True)
    sizes = np.concatenate([unpacked(r["counts"], r["n_words"], np.int32) for r in rows])
    word, follows = np.repeat(place.astype(np.int32), np.abs(sizes)), np.repeat(sizes < 0, np.abs(sizes))
    other = np.concatenate([unpacked(r["other"], r["n_tokens"], np.uint16) for r in rows]).astype(np.int32)
    far, far_place = np.unique(np.concatenate([unpacked(r["rare"], r["n_rare"], np.uint64) for r in rows]), return_inverse=True)
    train = np.ones(len(word)) if train is None else train
    # What follows a rare word is all here, so it tells how often that word occurs.
    own, number = np.bincount(word[follows], train[follows], len(distinct)), known.place(distinct)
    own = np.where(distinct == END, known.by_place[START], np.where(number == RARE, own, known.by_place[number]))[word]
    far_counts = np.zeros(len(far))
    for r in answers:
        asked = unpacked(r["words"], r["n_words"], np.int64).view(np.uint64)
        at = np.searchsorted(far, asked)
        hit = at < len(far)
        hit[hit] = far[at[hit]] == asked[hit]
        far_counts[at[hit]] = unpacked(r["counts"], r["n_words"], np.int64)[hit]
    others, is_rare = known.by_place[other].astype(float), other == RARE
    others[is_rare] = far_counts[far_place]
    ends = np.where(follows, other == known.place(np.array([END]))[0], distinct[word] == END)
    ends[is_rare] = far[far_place] == END
    other[is_rare] = (1 << 16) + far_place
    total, context = np.where(follows, others, own), np.where(follows, own, others)
    del own, others, is_rare, far_place
    pair = word.astype(np.int64)
    for part, bits in ((other, 32), (follows, 1)):
        pair <<= bits
        pair |= part
    del word, other, follows
    _, pair = np.unique(pair, return_inverse=True)
    return total, context, np.bincount(pair, train)[pair], ends


def received(batches: Iterator[pa.RecordBatch]) -> tuple[list[dict], list[dict]]:
    """A partition's packed tokens, and its counts of rare words."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    return [r for r in rows if r["pack"] is not None], [r for r in rows if r["pack"] is None]


def level(count: np.ndarray) -> np.ndarray:
    """Contexts of like frequency share their weights: the count's power of two."""
    return np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), LEVELS - 1)


def learn(pairs: DataFrame, counts, known: Counts, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform share by level.

    Deleted estimates of all training tokens are gathered as a histogram of bounded size,
    two cells to each power of two; expectation-maximisation runs on its cells.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (rows, answers), known = received(batches), counts.value
        if not rows:
            return
        total, context, n, _ = measured(rows, answers, known)
        with np.errstate(divide="ignore"):
            p2 = np.where(n > 1, np.round(2 * np.log2(np.maximum(n - 1, 1) / np.maximum(context - 1, 1))), 1)
            p1 = np.where(total > 1, np.round(2 * np.log2(np.maximum(total - 1, 1) / max(known.n - 1, 1))), 1)
        # Both are from -128 to 1.
        cells, n = np.unique(level(context) << 16 | (p2.astype(np.int64) + 128) << 8 | (p1.astype(np.int64) + 128), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cells >> 16, (cells >> 8 & 255) - 128, (cells & 255) - 128, n.astype(float))], names=["level", "p2", "p1", "n"])

    cells = map_batches(pairs, run, "level bigint, p2 bigint, p1 bigint, n double").groupBy("level", "p2", "p1").agg(F.sum("n").alias("n")).collect()
    weights = np.full((LEVELS, 3), 1 / 3)
    if not cells:
        return weights
    table = np.array([tuple(r) for r in cells], dtype=float)
    p = np.column_stack([*(np.where(table[:, c] > 0, 0, 2 ** (table[:, c] / 2)) for c in (1, 2)), np.full(len(table), 1 / (known.distinct + 1))])
    for at in np.unique(table[:, 0]).astype(int):
        own = table[:, 0] == at
        for _ in range(rounds):
            share = p[own] * weights[at]
            share *= (table[own, 3] / share.sum(axis=1))[:, None]
            weights[at] = share.sum(axis=0) / share.sum()
    weights = np.maximum(weights, 1e-6)
    return weights / weights.sum(axis=1, keepdims=True)


def score(docs: DataFrame, learned_from, text: str = "text", keep: tuple[str, ...] = ("doc_id",), frequent: int = CONTEXTS) -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    ``learned_from``: a condition on ``docs``; only texts that meet it are counted. Columns:
    ``keep``, ``n_tokens`` (white-space words, A-Z lower-cased, and one end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (single words, one added to each
    count) and ``score``. ``frequent`` (below 65,000) words are spread over partitions. Null and empty texts have the end token only.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(*keep, F.xxhash64(*keep, whole).alias("key"), whole.alias("text"), F.coalesce(learned_from, F.lit(False)).alias("train"))
    rows = keyed.select("key", "text", "train")
    # Empty texts have an end token too, so each counts as a few characters.
    size = rows.agg(F.sum(F.length("text") + 6)).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_CHARS))
    known, table = count_words(rows, frequent)
    counts = spark.sparkContext.broadcast(known)
    rare = rare_counts(rows, counts, table, partitions)
    weights = spark.sparkContext.broadcast(learn(dealt(rows, counts, rare, partitions, False), counts, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (rows, answers), known = received(batches), counts.value
        if not rows:
            return
        doc = [unpacked(r["doc"], r["n_tokens"], np.int32) for r in rows]
        train = np.concatenate(doc) & 1
        total, context, seen, ends = measured(rows, answers, known, train)
        w = weights.value[level(context)]
        p = w[:, 0] * seen / np.maximum(context, 1) + w[:, 1] * total / max(known.n, 1) + w[:, 2] / (known.distinct + 1)
        base = np.log10((total + 1) / (known.n + known.distinct + 1))
        values, start = (np.ones(len(total)), total > 0, ends, base, np.log10(p)), 0
        for r, own in zip(rows, doc, strict=True):
            part = slice(start, start + len(own))
            sums = np.stack([np.bincount(own >> 1, v[part], r["n_docs"]) for v in values])
            yield pa.RecordBatch.from_arrays([pa.array([r["pack"]]), pa.array([r["n_docs"]]), pa.array([packed(sums)], pa.binary()), pa.array([r["docs"]], pa.binary())], names=["pack", "n_docs", "sums", "docs"])
            start += len(own)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        keys: dict[int, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                sums[r["pack"]] = sums.get(r["pack"], 0) + unpacked(r["sums"], len(_SUMS) * r["n_docs"], np.float64).reshape(len(_SUMS), -1)
                if r["docs"] is not None:
                    keys[r["pack"]] = unpacked(r["docs"], r["n_docs"], np.int64)
        for pack, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[pack], *own)], names=["key", *_SUMS])

    parts = map_batches(dealt(rows, counts, rare, partitions, True), run, "pack bigint, n_docs bigint, sums binary, docs binary")
    merged = map_batches(parts.repartition(partitions, "pack"), merge, "key bigint, " + ", ".join(f"{c} double" for c in _SUMS))
    # Repeated rows share a key; each has one end token, so these tell how many there are.
    summed = merged.groupBy("key").agg(*[(F.sum(c) / F.sum("copies")).alias(c) for c in _SUMS if c != "copies"])
    return keyed.select(*keep, "key").join(summed, "key").select(
        *keep, F.round("n_tokens").cast("bigint").alias("n_tokens"), F.round("n_known").cast("bigint").alias("n_known"), F.lit(known.n).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
