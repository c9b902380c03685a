"""Finding passages of benchmark items in documents with an index of each shard's words.

A shard is a run of documents within a task. Its words that may belong to a match are
indexed once (sorted suffixes, a wavelet matrix over the preceding words, sampled
positions); every phrase is then searched backward, its occurrences are located and
the words under them are merged into spans.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import ALPHANUMERIC, extended, map_batches, owners, slices, strings, sums, words

#: Words of a phrase; an item with fewer is one phrase.
WINDOW = 13
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 2 << 20
#: Text of one shard.
SHARD_BYTES = 1 << 21
#: Every so many positions of a shard are stored; others are reached by steps backward.
SAMPLED = 8


class Phrases:
    """All phrases of a block of items, as numbers of the words that occur in them (from 1)."""

    def __init__(self, texts: list[str | None], window: int = WINDOW):
        hashes, at = words(strings(pa.array(texts, pa.string())), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        length = np.minimum(np.diff(at), window)
        starts = [np.arange(a, b - n + 1) for a, b, n in zip(at[:-1], at[1:], length, strict=True) if n]
        owner = np.repeat(np.flatnonzero(length), [len(s) for s in starts])
        starts = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
        size = length[owner]
        column = np.arange(window)
        rows = np.zeros((len(starts), window), dtype=np.int64)
        used = column < size[:, None]
        rows[used] = numbers[(starts[:, None] + column)[used]] + 1
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), owner]), axis=1)
        self.items, self.item_at = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.rows) + 1))
        self.sizes = (self.rows > 0).sum(axis=1)
        self.shortest = int(self.sizes.min()) if len(self.sizes) else 0


class ShardIndex:
    """Index of a sequence of numbers from 0; the sequence ends with its only highest number."""

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        order = np.argsort(sequence, kind="stable")
        rank = np.unique(sequence, return_inverse=True)[1]
        depth = 1
        while rank[order[-1]] < n - 1:  # twice the depth each time until all suffixes differ
            following = np.zeros(n, dtype=np.int64)
            following[:-depth] = rank[depth:] + 1
            key = rank * (n + 1) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            depth *= 2
        self.size, self.places = n, np.where(order % SAMPLED == 0, order, -1)
        self.places[0 if n == 1 else rank[0]] = 0
        self.before = np.searchsorted(np.sort(sequence), np.arange(int(sequence.max()) + 2))
        level = sequence[order - 1]
        self.bits: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(sequence.max()).bit_length()))):
            bit = (level >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.bits.append((shift, ones, n - int(ones[-1])))
            level = np.concatenate([level[bit == 0], level[bit == 1]])

    def rank(self, number: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each number stands among the first i preceding words, counted through the wavelet levels."""
        start = np.zeros_like(i)
        for shift, ones, zeros in self.bits:
            high = (number >> shift) & 1 == 1
            i = np.where(high, zeros + ones[i], i - ones[i])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return i - start

    def preceding(self, i: np.ndarray) -> np.ndarray:
        """The word before the i-th suffix."""
        number = np.zeros_like(i)
        for shift, ones, zeros in self.bits:
            bit = ones[i + 1] - ones[i]
            number |= bit << shift
            i = np.where(bit == 1, zeros + ones[i], i - ones[i])
        return number

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Each phrase's range among the sorted suffixes."""
        low, high = np.zeros(len(phrases.rows), np.int64), np.full(len(phrases.rows), self.size, np.int64)
        for column in reversed(range(phrases.rows.shape[1])):
            live = np.flatnonzero((phrases.sizes > column) & (low < high))
            number = phrases.rows[live, column]
            if not len(live):
                continue
            there = number < len(self.before) - 1
            number = np.where(there, number, 0)
            low[live] = self.before[number] + self.rank(number, low[live])
            high[live] = np.where(there, self.before[number] + self.rank(number, high[live]), low[live])
        return low, high

    def locate(self, i: np.ndarray) -> np.ndarray:
        """Where the i-th suffixes begin: steps backward to a stored position."""
        steps, left = np.zeros_like(i), np.flatnonzero(self.places[i] < 0)
        i = i.copy()
        while len(left):
            number = self.preceding(i[left])
            i[left] = self.before[number] + self.rank(number, i[left])
            steps[left] += 1
            left = left[self.places[i[left]] < 0]
        return self.places[i] + steps


def find(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where texts' words begin (with the end), which words are under a phrase, and (text, item) pairs found."""
    hashes, at = words(texts, ALPHANUMERIC)
    hit, none = np.zeros(len(hashes) + 1, dtype=np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.rows):
        return at, hit[:-1] > 0, none, none
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
    # Only runs of benchmark words at least as long as the shortest phrase can hold one.
    cut = np.zeros(len(number) + 1, dtype=bool)
    cut[at], cut[-1] = True, True
    cut[:-1] |= number == 0
    cut[1:] |= number == 0
    bounds = np.flatnonzero(cut)
    run = np.diff(bounds, append=len(number))
    kept = np.repeat((run >= phrases.shortest) & (number[np.minimum(bounds, len(number) - 1)] > 0), run)
    source = np.flatnonzero(kept)
    if not len(source):
        return at, hit[:-1] > 0, none, none
    gap = np.flatnonzero(cut[source])  # each run is preceded by a 0
    sequence = np.append(np.insert(number[source], gap, 0), len(phrases.vocabulary) + 1)
    source = np.append(np.insert(source, gap, -1), -1)
    index = ShardIndex(sequence)
    low, high = index.search(phrases)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    begin = source[index.locate(np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum())))]
    np.add.at(hit, begin, 1)
    np.add.at(hit, begin + phrases.sizes[phrase], -1)
    pairs = np.unique((np.searchsorted(at, begin, "right") - 1) * len(phrases.rows) + phrase)
    text, phrase = np.divmod(pairs, len(phrases.rows))
    many = phrases.item_at[phrase + 1] - phrases.item_at[phrase]
    item = phrases.items[np.repeat(phrases.item_at[phrase] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]
    found = np.unique(np.stack([np.repeat(text, many), item]), axis=1)
    return at, np.cumsum(hit[:-1]) > 0, found[0], found[1]


_built: dict[str, Phrases] = {}


def _phrases(name: str, texts: list[str | None], window: int) -> Phrases:
    """A worker's phrases of a block of items, built once; only the last block's stay."""
    if name not in _built:
        _built.clear()
        _built[name] = Phrases(texts, window)
    return _built[name]


def mark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Adds what each whole text shares with the items; columns of these names are replaced.

    - ``n_words``: words of the text (runs of letters, digits and non-ASCII signs, A-Z lower-cased)
    - ``hit_spans``: merged spans of words under any phrase of ``window`` item words (end exclusive)
    - ``hit_items``: ids, as text, of the items with such phrases, each once

    Null and empty texts have no words. Items without words match nothing; items without
    an id mark words but are not listed. The items are taken in blocks of bounded size,
    one pass over the documents for each, all within one stage.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    marked = docs
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        marked = _mark_block(marked, docs, text, [r.id for r in rows], [r.text for r in rows], window, block == 0)
    return marked


def _mark_block(marked: DataFrame, docs: DataFrame, text: str, ids: list, texts: list, window: int, first: bool) -> DataFrame:
    shared, name = docs.sparkSession.sparkContext.broadcast((ids, texts)), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        phrases = _phrases(name, texts, window)
        for batch in batches:
            for part, own in slices(batch, text, SHARD_BYTES):
                at, hit, text_no, item_no = find(own, phrases)
                found: list[list[str]] = [[] for _ in range(len(part))]
                if not first:
                    found = part.column("hit_items").to_pylist()
                    earlier = part.column("hit_spans").to_pylist()
                    for start, spans in zip(at[:-1], earlier, strict=True):
                        for span in spans:
                            hit[start + span["start"] : start + span["end"]] = True
                    part = part.select([f for f in part.schema.names if f not in ("n_words", "hit_spans", "hit_items")])
                for t, i in zip(text_no.tolist(), item_no.tolist(), strict=True):
                    if ids[i] is not None and ids[i] not in found[t]:
                        found[t].append(ids[i])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(at)), _spans(hit, at), pa.array(found, pa.list_(pa.string()))],
                    names=[*part.schema.names, "n_words", "hit_spans", "hit_items"],
                )

    return map_batches(marked, run, extended(docs.schema, {"n_words": "bigint", "hit_spans": "array<struct<start:bigint,end:bigint>>", "hit_items": "array<string>"}))


def _spans(hit: np.ndarray, at: np.ndarray) -> pa.Array:
    """Runs of hit words by text, counted from the text's first word."""
    owner = owners(at)
    begins, ends = hit.copy(), hit.copy()
    same = owner[1:] == owner[:-1]
    begins[1:] &= ~(hit[:-1] & same)
    ends[:-1] &= ~(hit[1:] & same)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    base = at[owner[start]]
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums(begins, at))]).astype(np.int32)), spans)


def contaminated() -> F.Column:
    """A text is contaminated if a twentieth of its words or more are under phrases."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def n_hit() -> F.Column:
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
