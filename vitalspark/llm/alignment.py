"""Aligning the tokens that two vocabularies make of the same texts.

Both token lists cover the same bytes. A dictionary from each token's end to its place is
made for either list; the ends that both hold cut the lists into groups of tokens that
cover the same bytes, and the tokens that end together there are linked. How often two ids
are linked in the whole corpus tells which token of one vocabulary answers to which of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitalspark.llm.arrow_text import extended, map_batches, slices
from vitalspark.llm.word_tokens import Store
from vitalspark.session import scratch_path

#: A single space before a sign: no token of either vocabulary reaches across it.
CUT = re.compile("(?<! ) (?=[^\\s\u180e])")
SPACE_MARK = "\u2581"
BYTE = re.compile("<0x([0-9A-F]{2})>")
#: Distinct stretches of text, and their characters, that a worker remembers at most; the memory starts anew beyond it.
REMEMBERED = 600_000
REMEMBERED_CHARS = 32 << 20
#: Pairs of ids, the most frequent ones, whose counts are sent to every worker (some MB); the counts of all others are joined.
FREQUENT = 1 << 16
SECOND_IDS = 1 << 20


def aligned(a: list[int], b: list[int]) -> np.ndarray:
    """Where the groups end that two lists of tokens for the same bytes fall into, as places in both
    lists, given the tokens' lengths in bytes."""
    in_a = dict(zip(accumulate(a), count(1)))
    in_b = dict(zip(accumulate(b), count(1)))
    common = sorted(in_a.keys() & in_b.keys())
    places = [np.fromiter(map(own.__getitem__, common), np.int64, len(common)) for own in (in_a, in_b)]
    return np.stack(places, axis=1)


def byte_level() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts stretch by stretch; a stretch that comes again is looked up.

    ``first`` is the JSON text of a byte-level vocabulary, ``second`` the model of a vocabulary of
    pieces that start at spaces, with bytes to fall back on.
    """

    def __init__(self, first: str, second: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark shares out the cores
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        signs = byte_level()
        self.first_bytes = {i: bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode() for token, i in self.first.get_vocab().items()}
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("pieces with a space after other signs can't be aligned stretch by stretch")
        self.second_bytes = [bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p)) else p.replace(SPACE_MARK, " ").encode() for p in pieces]
        self.first_sizes = np.array([len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)], dtype=np.int64)
        self.second_sizes = np.array([len(p) for p in self.second_bytes], dtype=np.int64)
        names = np.char.mod("%d", np.arange(max(len(self.first_sizes), len(self.second_sizes)))).astype("S")
        self.n_digits = np.char.str_len(names)
        self.digits = names.astype(f"S{names.itemsize + 1}").view(np.uint8).reshape(len(names), -1)
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.chars = 0
        self.groups: list[str] = []
        self.counts, self.links = np.zeros((0, 4), np.int64), Store(np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Of each text: its tokens in both lists and its groups, as numbers and as text; then all linked
        pairs (first id, then second, in one number) and where each text's begin, with the end.

        Texts that are empty or whose tokens don't give back their bytes have no tokens.
        """
        if len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self._forget()
        parts = [self._parts(t) for t in texts]
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        self._learn(list(islice(self.known, len(self.groups), None)))
        at = np.concatenate([[0], np.cumsum(sizes)])
        total = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[numbers], axis=0)])
        counts = total[at[1:]] - total[at[:-1]]
        good = counts[:, 3] == 0
        numbers = numbers[np.repeat(good, sizes)]
        sizes = np.where(good, sizes, 0)
        listed, own = iter(numbers.tolist()), self.groups
        groups = [";".join([own[i] for i in islice(listed, n)]) for n in sizes.tolist()]
        links, lengths = self.links.get(numbers)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return counts[:, :3] * good[:, None], groups, links, ends

    @staticmethod
    def _parts(text: str) -> list[str]:
        """The stretches of a text, each less the space before it."""
        if not text:
            return []
        first, *rest = CUT.split(f" {text}")
        return [first[1:], *rest] if first else rest

    def _learn(self, parts: list[str]) -> None:
        """Aligns new stretches, one after another as if they were one text."""
        if not parts:
            return
        self.chars += sum(map(len, parts))
        texts = [f" {p}" for p in parts]
        good = np.array([SPACE_MARK not in p for p in parts])  # the sign itself can't be told from a space
        a, b, whole = self._encoded([t for t, ok in zip(texts, good, strict=True) if ok])
        if not whole:
            good = np.array([self._encoded([t])[2] for t in texts])
            a, b, whole = self._encoded([t for t, ok in zip(texts, good, strict=True) if ok])
        sizes_a, sizes_b = self.first_sizes[a], self.second_sizes[b]
        ends = aligned(sizes_a.tolist(), sizes_b.tolist())
        total_a = np.cumsum(sizes_a)
        bytes_at = np.cumsum(np.where(good, [len(t.encode()) for t in texts], 0))
        last = np.searchsorted(total_a[ends[:, 0] - 1], bytes_at, "right")
        n_groups = np.diff(last, prepend=0)
        until = np.concatenate([[[0, 0]], ends])[last]
        text, text_at = self._listed(a, b, ends)
        at = text_at[until.sum(axis=1)]
        self.groups += [text[i : max(i, j - 1)] for i, j in zip([0, *at[:-1].tolist()], at.tolist(), strict=True)]
        self.counts = np.concatenate([self.counts, np.column_stack([np.diff(until, axis=0, prepend=0), n_groups, ~good])])
        self.links.add(a[ends[:, 0] - 1] * SECOND_IDS + b[ends[:, 1] - 1], n_groups)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, bool]:
        """Both token lists of stretches in a row, and whether both give back the text."""
        runs = [i for i, t in enumerate(texts) if not i or not CUT.match(t)]  # white space could join what stands before it
        joined = ["".join(texts[i:j]) for i, j in zip(runs, [*runs[1:], len(texts)], strict=True)]
        a = list(chain.from_iterable(e.ids for e in self.first.encode_batch_fast(joined, add_special_tokens=False)))
        b = list(chain.from_iterable(self.second.encode([t[1:] for t in texts], num_threads=1)))
        given = [b"".join(map(own.__getitem__, ids)) for own, ids in ((self.first_bytes, a), (self.second_bytes, b))]
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), given[0] == given[1] == "".join(texts).encode()

    def _listed(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, each with its end sign, and where each token's text begins, with the end."""
        sizes = np.diff(ends, axis=0, prepend=0)
        signs, ids = np.full(len(a) + len(b), ord(",")), np.empty(len(a) + len(b), dtype=np.int64)
        place_a = np.arange(len(a)) + np.repeat(ends[:, 1] - sizes[:, 1], sizes[:, 0])
        place_b = np.arange(len(b)) + np.repeat(ends[:, 0], sizes[:, 1])
        ids[place_a], ids[place_b] = a, b
        signs[place_a[ends[:, 0] - 1]], signs[place_b[ends[:, 1] - 1]] = ord("|"), ord(";")
        digits, lengths = self.digits[ids], self.n_digits[ids]
        digits[np.arange(len(ids)), lengths] = signs
        used = np.arange(digits.shape[1]) <= lengths[:, None]
        return digits[used].tobytes().decode(), np.concatenate([[0], np.cumsum(lengths + 1)])


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(names: tuple[str, str], first: str, second: bytes) -> Aligner:
    """A worker's aligner for these vocabularies, built once."""
    if names not in _aligners:
        _aligners[names] = Aligner(first, second)
    return _aligners[names]


def aligned_tokens(docs: DataFrame, first: str, second: str, text: str = "text", groups: str | None = "groups") -> DataFrame:
    """Adds how the tokens by the vocabularies at ``first`` and ``second`` answer to each other.

    - ``n_first``, ``n_second``, ``n_groups``: tokens, and groups that cover the same bytes
    - ``groups_sha256``: a digest of the groups, and under the name of ``groups`` their text,
      ``a1,a2|b1;a3|b2`` with the ids in order (left out with None)
    - ``links``: the id pairs linked in the text (``pair``: the first id times ``SECOND_IDS``, plus
      the second) and how many ``times``

    Texts are encoded with a space before them. Null and empty texts, and those whose tokens
    don't give back their bytes, have no tokens. Columns of these names are replaced.
    """
    added = {"n_first": "bigint", "n_second": "bigint", "n_groups": "bigint", "groups_sha256": "string"}
    added |= ({groups: "string"} if groups else {}) | {"links": "array<struct<pair:bigint,times:bigint>>"}
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast((Path(first).read_text(encoding="utf-8"), Path(second).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner((first, second), *shared.value)
        for batch in batches:
            for part, texts in slices(batch, text):
                counts, listed, links, at = own.align(texts.to_pylist())
                pairs, place = np.unique(links, return_inverse=True)
                in_text, times = np.unique(np.repeat(np.arange(len(part)), np.diff(at)) * max(1, len(pairs)) + place, return_counts=True)
                ends = np.searchsorted(in_text, np.arange(len(part) + 1) * max(1, len(pairs)))
                fields = pa.StructArray.from_arrays([pa.array(pairs[in_text % max(1, len(pairs))]), pa.array(times.astype(np.int64))], ["pair", "times"])
                digests = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in listed])
                columns = [*map(pa.array, counts.T), digests, *([pa.array(listed)] if groups else []), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return map_batches(docs, run, extended(docs.schema, added))


def link_counts(texts: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all texts (``seen``), and whether no other first id
    is linked with its second id more often (``best``)."""
    seen = texts.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("seen"))
    second = F.col("pair") % SECOND_IDS
    most = seen.groupBy(second.alias("second")).agg(F.max("seen").alias("most"))
    return seen.join(most, second == F.col("second")).select("pair", "seen", (F.col("seen") == F.col("most")).alias("best"))


def agreement(texts: DataFrame) -> DataFrame:
    """Adds to the rows of ``aligned_tokens`` how usual their links are in the whole table.

    - ``n_links``: links of the text
    - ``n_best``: those whose first id is the most frequent partner of their second id, ties included
    - ``count_sum``: the sum of their pairs' counts

    ``texts`` is written to the scratch folder first, as it is read several times. An empty table gives no rows.
    """
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "aligned")
    texts.withColumn("__row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    link_counts(texts).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    counts.orderBy(F.desc("seen"), "pair").limit(FREQUENT).write.parquet(f"{path}/frequent")
    frequent = F.broadcast(spark.read.parquet(f"{path}/frequent"))
    links = texts.select("__row", F.inline("links"))
    both = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    sums = both.groupBy("__row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("seen") * F.col("times")).alias("count_sum")
    )
    added = ["n_links", "n_best", "count_sum"]
    return texts.drop(*added).join(sums, "__row", "left").drop("__row").fillna(0, added)
