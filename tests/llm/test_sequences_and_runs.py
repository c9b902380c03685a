"""Packing, alignment of two vocabularies and periodic runs against plain code on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalspark.llm import alignment, packing, periodic_runs, queries
from vitalspark.llm.word_tokens import WordTokens

SIGNS = ["a", "The", "'s", "'ve", "'", " ", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "é", "漢", "12", "²", ".", "😀", "́", "\x1c", "İ", "ΑΣ", "ß", "가", "᠎", "\x00", "<|endoftext|>", "<s>", "<0x0A>"]


def invented(seed, n, signs=SIGNS, longest=30):
    rnd = random.Random(seed)
    return [None, "", " ", "\n", " a", "a  "] + ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, tokens string, runs string")


@pytest.mark.parametrize("capacity", [8, 2048])
@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_every_token_has_one_place(n, capacity):
    sizes = np.random.default_rng(n).integers(1, 3 * capacity, n)
    filled, places = Counter(), defaultdict(list)
    for doc, start, length, sequence, offset in packing.pack(sizes, capacity).tolist():
        assert length > 0 and filled[sequence] == offset
        filled[sequence] += length
        places[doc].append((start, length))
    for doc, size in enumerate(sizes):
        end = 0
        for start, length in sorted(places[doc]):
            assert start == end
            end += length
        assert end == size
    short = [v for v in filled.values() if v != capacity]
    assert all(v < capacity and v & (v - 1) == 0 for v in short) and len(short) == len(set(short))


def test_most_short_documents_stay_whole():
    sizes = np.random.default_rng(1).integers(1, 2048, 5000)
    pieces = packing.pack(sizes)
    assert len(pieces) < len(sizes) + sizes.sum() / 2048 + 12


def test_words_encode_like_whole_texts():
    with open(queries.vocabulary(queries.WORD_VOCABULARY), encoding="utf-8") as file:
        own = WordTokens(file.read())
    texts = [t or "" for t in invented(1, 3000)] + ["Word, words; ÉCOLE! über... x" * 50]
    ids, at = own.encode([t.encode() for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)] == [e.ids for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_sequences_hold_the_documents(spark):
    texts = [*invented(2, 60, longest=900), "word " * 30_000, "same", "same"]
    path = queries.vocabulary(queries.WORD_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        tokenizer = WordTokens(file.read()).tokenizer
    rows = packing.packed_sequences(frame(spark, texts), path, end_id=1, capacity=64).collect()
    found = defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == sum(p.length for p in r.pieces)
        for p in r.pieces:
            found[p.doc_id][p.start] = ids[p.offset : p.offset + p.length]
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        assert sum((found[i][k] for k in sorted(found[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.packed_sequences(frame(spark, []), path, end_id=1).collect() == []


def plainly_aligned(own, text):
    """Groups of (first ids, second ids), walking both token lists side by side."""
    a, b = own.first.encode(f" {text}", add_special_tokens=False).ids, own.second.encode(text)
    a_bytes, b_bytes = [own.first_bytes[i] for i in a], [own.second_bytes[i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        k, m, left, right = i + 1, j + 1, len(a_bytes[i]), len(b_bytes[j])
        while left != right:
            if left < right:
                left, k = left + len(a_bytes[k]), k + 1
            else:
                right, m = right + len(b_bytes[m]), m + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("frequent", [3, alignment.FREQUENT])
def test_alignment_agrees_with_a_walk(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [*invented(3, 400), "▁", "a ▁b", "the of " * 5000, "same text", "same text"]
    paths = queries.vocabulary(queries.BYTE_VOCABULARY), queries.vocabulary(queries.PIECE_VOCABULARY)
    with open(paths[0], encoding="utf-8") as first, open(paths[1], "rb") as second:
        own = alignment.Aligner(first.read(), second.read())
    groups = [plainly_aligned(own, t or "") for t in texts]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    seen = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (_, b), n in seen.items():
        most[b] = max(most[b], n)
    rows = alignment.agreement(alignment.aligned_tokens(frame(spark, texts), *paths)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own_groups, own_links = groups[r.doc_id], links[r.doc_id]
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own_groups)
        assert r.groups == listed and r.groups_sha256 == (hashlib.sha256(listed.encode()).hexdigest() if listed else "")
        assert (r.n_first, r.n_second, r.n_groups) == (sum(len(a) for a, _ in own_groups), sum(len(b) for _, b in own_groups), len(own_groups))
        assert (r.n_links, r.n_best, r.count_sum) == (len(own_links), sum(seen[x] == most[x[1]] for x in own_links), sum(seen[x] for x in own_links))
    assert alignment.agreement(alignment.aligned_tokens(frame(spark, []), *paths)).collect() == []


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def looping(rnd):
    """Made-up words, with stretches that repeat."""
    n, kinds, words = rnd.randint(0, 150), rnd.choice([1, 2, 2, 3, 50]), []
    while len(words) < n:
        unit = [rnd.randrange(kinds) for _ in range(rnd.randint(1, 20))]
        words += (unit * rnd.randint(1, 12))[: rnd.randint(1, 90)] if rnd.random() < 0.4 else unit[:1]
    return words


def test_runs_agree_with_every_period():
    rnd = random.Random(4)
    for n in [1, 2, 30] * 8:
        texts = [looping(rnd) for _ in range(n)]
        at = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), at).tolist()
        assert found == [[i, *run] for i, text in enumerate(texts) for run in plain_runs(text)]


def test_nested_runs_of_a_long_word():
    """A Fibonacci word has many runs within runs."""
    a, b = "0", "01"
    while len(b) < 1500:
        a, b = b, b + a
    words = np.array(list(map(int, b)))
    assert [tuple(r[1:]) for r in periodic_runs.find_runs(words, np.array([0, len(words)])).tolist()] == plain_runs(words.tolist())


def test_repeats_collapse(spark):
    texts = [None, "", " \t", "x " + "a b " * 12 + "y", "x " + "a b " * 11 + "y", "one\n" * 100_000, "é " * 24, "é " * 24]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(frame(spark, texts)).collect()}
    assert [rows[i].collapsed for i in range(len(texts))] == ["", "", "", "x a b y", "x " + "a b " * 11 + "y", "one", "é", "é"]
    assert [tuple(r) for r in rows[3].runs] == [(1, 24, 2)] and rows[4].runs == []
    assert periodic_runs.collapse_runs(frame(spark, [])).collect() == []
