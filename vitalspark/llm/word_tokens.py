"""Token ids by a vocabulary that never joins words, so each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
from tokenizers import Tokenizer

#: Distinct words, and their bytes, that a worker remembers at most; the memory starts anew beyond it.
REMEMBERED = 700_000
REMEMBERED_BYTES = 32 << 20
#: A word of Latin letters and the signs after it, which no vocabulary joins.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: Words encoded in one go.
TOGETHER = 1000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the spans in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


class WordNumbers:
    """Gives each distinct word (of bytes) its own number, in the order in which words are first seen."""

    def __init__(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict(count().__next__)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words in a row, and where each text's words begin, with the end.

        Words are separated by ASCII white space.
        """
        words = [text.split() for text in texts]
        at = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(at[-1])), at


class Store:
    """Lists of token ids (or pairs of them), numbered in the order in which they are added."""

    def __init__(self, kind: type = np.int32) -> None:
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])

    def get(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these lists in a row, and the lists' lengths."""
        lengths = self.lengths[numbers]
        return self.ids[spans(self.starts[numbers], lengths)], lengths


class WordTokens:
    """Encodes texts by a vocabulary of the ``tokenizers`` library, given as its JSON text.

    The vocabulary must lower-case, drop white space before it looks for tokens, keep letters
    and signs apart and mark each last token of a run: then a text's ids are those of its words
    in a row. Special tokens' strings count as the library counts them.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark shares out the cores
        self.tokenizer = Tokenizer.from_str(vocabulary)
        suffix = self.tokenizer.model.end_of_word_suffix
        tokens = self.tokenizer.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.last[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.bytes, self.of_words = WordNumbers(), 0, Store()
        self.parts, self.of_parts = defaultdict(count().__next__), Store()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin, with the end."""
        if len(self.words.known) > REMEMBERED or self.bytes > REMEMBERED_BYTES:
            self._forget()
        numbers, at = self.words.of(texts)
        self._learn(list(islice(self.words.known, len(self.of_words.starts), None)))
        ids, sizes = self.of_words.get(numbers)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[at]

    def _learn(self, words: list[bytes]) -> None:
        if not words:
            return
        self.bytes += sum(map(len, words))
        parts, n_parts = [], []
        for word in map(bytes.decode, words):
            plain = PLAIN.fullmatch(word)
            own = [p for p in (plain[1].lower(), plain[2]) if p] if plain else [word]
            parts += own
            n_parts.append(len(own))
        numbers = np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts))
        self._learn_parts(list(islice(self.parts, len(self.of_parts.starts), None)))
        ids, sizes = self.of_parts.get(numbers)
        ends = np.cumsum(n_parts)
        total = np.concatenate([[0], np.cumsum(sizes)])
        self.of_words.add(ids, total[ends] - total[ends - n_parts])

    def _learn_parts(self, parts: list[str]) -> None:
        """Letters alone are encoded many at once, as the last token of each is marked."""
        plain = np.array([PLAIN.fullmatch(p) is not None for p in parts], dtype=bool)
        letters, others = [p for p, ok in zip(parts, plain, strict=True) if ok], [p for p, ok in zip(parts, plain, strict=True) if not ok]
        joined = [" ".join(letters[i : i + TOGETHER]) for i in range(0, len(letters), TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self._ids(joined)), np.int64)
        found = self._ids(others)
        own = Store()
        own.add(ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        lengths = np.array([len(f) for f in found], dtype=np.int64)
        own.add(np.fromiter(chain.from_iterable(found), np.int64), lengths)
        order = np.empty(len(parts), dtype=np.int64)
        order[plain], order[~plain] = np.arange(len(letters)), len(letters) + np.arange(len(others))
        self.of_parts.add(*own.get(order))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_encoders: dict[str, WordTokens] = {}


def word_tokens(name: str, vocabulary: str) -> WordTokens:
    """A worker's encoder for this vocabulary, built once."""
    if name not in _encoders:
        _encoders[name] = WordTokens(vocabulary)
    return _encoders[name]
