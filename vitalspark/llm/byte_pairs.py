"""Byte-level BPE encoding and decoding by two tiers.

A text is split into pre-tokens. Those that stand in the vocabulary as a whole are
resolved by a minimal perfect hash over it; the others are merged from their bytes,
taking the best-ranked neighbours from a heap until none can be joined.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import extended, map_batches, mixed, slices, span_hashes

#: Pre-tokens merged from bytes, and pairs of tokens, that a worker remembers at most; the memory starts anew beyond it.
REMEMBERED = 300_000
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each code point: white space, letter, number or other."""
    kinds = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for start in range(0, len(kinds), 1 << 11):
        if 0xD800 <= start < 0xE000:  # surrogates, which no text holds
            continue
        block = "".join(map(chr, range(start, start + (1 << 11))))
        for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for m in regex.finditer(pattern, block):
                kinds[start + m.start() : start + m.end()] = kind
    return kinds


def pre_tokens(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts begin, given all their code points in a row.

    A pre-token is a run of letters, of numbers or of other signs, with one space
    before it if there is one; or an English contraction's ending; or white space that
    no such run takes up. ``at`` says where each text begins, with the end.
    """
    n = len(points)
    kind = _kinds()[points]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    begins = edge[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    follows = np.zeros(n, dtype=bool)  # white space right before another sign of its text
    follows[:-1] = space[:-1] & ~space[1:] & ~edge[1:n]
    taken = follows & (points == 32)
    begins[1:] &= ~taken[:-1]
    begins |= follows
    apostrophe = np.flatnonzero((points == 39) & begins)
    for ending in _CONTRACTIONS:
        hit = apostrophe[apostrophe + len(ending) < n]
        for i, sign in enumerate(ending, 1):
            hit = hit[(points[hit + i] == ord(sign)) & ~edge[hit + i]]
        begins[hit + 1] = False
        after = hit + len(ending) + 1
        after = after[after < n]
        begins[after] = True
    return np.flatnonzero(begins)


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own number below n; other keys are told by the stored key.

    Keys that share their place with no other settle on a level; the rest go on to the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys, self.values = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
        left, settled = np.arange(len(keys)), 0
        while len(left):
            place = self._place(keys[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left))[place] == 1
            numbers = np.full(2 * len(left), -1, dtype=np.int64)
            numbers[place[alone]] = settled + np.arange(int(alone.sum()))
            self.keys[numbers[place[alone]]], self.values[numbers[place[alone]]] = keys[left[alone]], left[alone]
            self.levels.append(numbers)
            settled, left = settled + int(alone.sum()), left[~alone]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the list that the hash was built from, or -1."""
        number = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            number[left] = numbers[self._place(keys[left], level, len(numbers))]
            left = left[number[left] < 0]
        hit = number >= 0
        hit[hit] = self.keys[number[hit]] == keys[hit]
        return np.where(hit, self.values[number], -1) if len(self.values) else number


class _Joined(dict):
    """The token that two neighbouring tokens make, or -1; looked up once."""

    def __init__(self, ids: dict[bytes, int], vocabulary: list[bytes]):
        self.ids, self.vocabulary = ids, vocabulary

    def __missing__(self, pair: tuple[int, int]) -> int:
        token = self[pair] = self.ids.get(self.vocabulary[pair[0]] + self.vocabulary[pair[1]], -1)
        return token


class Encoder:
    """``vocabulary``: every token's bytes by id; a lower id is joined first."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.ids = {token: i for i, token in enumerate(vocabulary)}
        texts = [(i, t) for i, token in enumerate(vocabulary) if (t := _text(token)) is not None]
        points = np.frombuffer("".join(t for _, t in texts).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) for _, t in texts], dtype=np.int64)
        self.whole = PerfectHash(span_hashes(_scattered(points), ends - np.diff(ends, prepend=0), ends))
        self.whole_ids = np.array([i for i, _ in texts], dtype=np.int32)
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.next, self.last = list(range(1, 65)), list(range(-1, 63))
        self.joined = _Joined(self.ids, vocabulary)
        self.merged: dict[int, tuple[int, ...]] = {}
        lengths = np.array([len(t) for t in vocabulary], dtype=np.int64)
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths
        self.flat = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token: neighbours are joined by rank, the first of equals first."""
        joined, end = self.joined, len(piece)
        parts = [self.bytes[b] for b in piece]
        after, before = self.next[:end], self.last[:end]
        if end > len(self.next):
            after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = []
        for i, pair in enumerate(zip(parts, parts[1:], strict=False)):
            if (token := joined[pair]) >= 0:
                heap.append((token, i, pair))
        heapq.heapify(heap)
        while heap:
            token, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if j >= end or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = token, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (new := joined[pair := (token, parts[k])]) >= 0:
                    heapq.heappush(heap, (new, i, pair))
            if (h := before[i]) >= 0 and (new := joined[pair := (parts[h], token)]) >= 0:
                heapq.heappush(heap, (new, h, pair))
        return tuple([p for p in parts if p >= 0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin, with the end."""
        text = "".join(texts)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        if not text:
            return np.zeros(0, np.int32), at
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        starts = pre_tokens(points, at)
        ends = np.append(starts[1:], len(points))
        distinct, first, place = np.unique(span_hashes(_scattered(points), starts, ends), return_index=True, return_inverse=True)
        found = self.whole.find(distinct)
        known = found >= 0
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        if len(self.joined) > REMEMBERED:
            self.joined.clear()
        pieces: list[tuple[int, ...]] = []
        misses = np.flatnonzero(~known)
        for key, a, b in zip(distinct[misses].tolist(), starts[first[misses]].tolist(), ends[first[misses]].tolist(), strict=True):
            piece = self.merged.get(key)
            if piece is None:
                piece = self.merged[key] = self.merge(text[a:b].encode())
            pieces.append(piece)
        counts = np.ones(len(distinct), dtype=np.int64)
        counts[misses] = [len(p) for p in pieces]
        begin = np.cumsum(counts) - counts
        store = np.empty(int(counts.sum()), dtype=np.int32)
        store[begin[known]] = self.whole_ids[found[known]]
        if pieces:
            store[_spans(begin[misses], counts[misses])] = np.fromiter(chain.from_iterable(pieces), np.int32)
        sizes = counts[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return store[_spans(begin[place], sizes)], before[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.flat[_spans(self.starts[ids], self.lengths[ids])].tobytes()


def _text(token: bytes) -> str | None:
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


def _scattered(points: np.ndarray) -> np.ndarray:
    return mixed(points.astype(np.uint64) + np.uint64(1))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the spans in a row."""
    if not len(starts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]))


def read_ranks(path: str) -> list[bytes]:
    """A vocabulary file: a line for each token, with its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        ranks = {int(i): base64.b64decode(token) for token, i in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


_encoders: dict[str, Encoder] = {}


def encoder(name: str, vocabulary: list[bytes]) -> Encoder:
    """A worker's encoder for this vocabulary, built once."""
    if name not in _encoders:
        _encoders[name] = Encoder(vocabulary)
    return _encoders[name]


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Adds ``ids``: each whole text's token ids. A null text has none; a column of that name is replaced.

    ``decoded`` names a further column for the bytes that these ids stand for, as ``decode``
    gives them; decoding in the same pass spares sending the ids to other workers.
    The vocabulary at ``path`` (some MB) is read on the driver and shipped to the workers.
    """
    added = {ids: "array<int>"} | ({decoded: "binary"} if decoded else {})
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, shared.value)
        for batch in batches:
            for part, texts in slices(batch, text):
                values, at = own.encode(texts.to_pylist())
                columns = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values))]
                if decoded:
                    columns.append(pa.array([own.decode(values[a:b]) for a, b in pairwise(at)], pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return map_batches(docs, run, extended(docs.schema, added))


def decode(docs: DataFrame, path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds ``out``: the bytes that the ids stand for. Null ids give no bytes."""
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                decoded = [own.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else b"" for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, out])

    return map_batches(docs, run, docs.select("*", F.lit(b"").alias(out)).schema)
