"""Passages that repeat the same words over and over, found whole and exactly.

A run is a stretch of words that equals itself ``period`` words on, with the smallest such
period. For each period, every run of three periods or more holds three neighbouring points
of a grid of that step with equal words; these are the candidates. How far each reaches is
read off a grammar of the text that recompression builds: blocks of one symbol and pairs of
symbols are replaced in turns, so that equal passages get equal symbols, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalspark.llm.arrow_text import extended, map_batches, mixed, owners, slices
from vitalspark.llm.word_tokens import WordNumbers, spans

#: Words of the shortest run that counts, and periods that it has at least.
SHORTEST, PERIODS = 24, 3
#: Bytes of text searched together; a longer text is searched alone.
GROUP_BYTES = 4 << 20
#: Candidates resolved together.
TOGETHER = 1 << 21
#: Symbols that the grammar's last level may have.
TOP = 64


def _numbered(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def compressed(symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The next level of a text: new symbols, and how many of the old ones each stands for.

    First each block of one symbol becomes a symbol. Then a coin parts the symbols into left and
    right ones, and each left one with a right one after it becomes a symbol with it.
    """
    first = np.flatnonzero(np.diff(symbols, prepend=-1) != 0)
    sizes = np.diff(first, append=len(symbols))
    blocks = _numbered(symbols[first] * (int(sizes.max()) + 1) + sizes)
    right = (mixed(blocks.astype(np.uint64) + (np.uint64(level + 1) << np.uint64(40))) & np.uint64(1)).astype(bool)
    opens = np.append(~right[:-1] & right[1:], False)
    start = np.flatnonzero(~np.append(False, opens[:-1]))
    partner = np.where(opens, np.append(blocks[1:], 0) + 1, 0)
    return _numbered(blocks[start] * (int(blocks.max()) + 2) + partner[start]), np.add.reduceat(sizes, start)


class Grammar:
    """Answers how long the passages from two places on are equal.

    ``symbols`` are numbers from 0 on; the first and the last must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        levels = [(symbols, np.zeros(0, np.int64))]
        while len(levels[-1][0]) > TOP:
            upper, sizes = compressed(levels[-1][0], len(levels))
            levels[-1] = (levels[-1][0], sizes)
            levels.append((upper, np.zeros(0, np.int64)))
        self.last = len(symbols) - 1
        self.forward = [self._level(*level) for level in levels]
        self.backward = [self._level(own[::-1], sizes[::-1]) for own, sizes in levels]

    @staticmethod
    def _level(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Symbols, the end of each one's block, the upper symbol that begins there or -1, and where the upper ones begin."""
        breaks = np.append(np.flatnonzero(np.diff(symbols)) + 1, len(symbols))
        block_end = np.repeat(breaks, np.diff(breaks, prepend=0))
        begins = np.cumsum(sizes) - sizes
        upper = np.full(len(symbols), -1, dtype=np.int64)
        upper[begins] = np.arange(len(begins))
        return symbols, block_end, upper, begins

    def after(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the equal passages that begin at ``x`` and at ``y``."""
        return self._equal(self.forward, x, y)

    def before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the equal passages that end right before ``x`` and ``y``."""
        return self._equal(self.backward, self.last + 1 - x, self.last + 1 - y)

    @staticmethod
    def _equal(levels: list[tuple[np.ndarray, ...]], x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Goes up while whole upper symbols are equal, on where symbols are, and down where they differ."""
        begin, length = x, np.zeros(len(x), np.int64)
        x, y, level, active = x.copy(), y.copy(), np.zeros(len(x), np.int64), np.arange(len(x))
        while len(active):
            for k in np.unique(level[active]).tolist():
                own = active[level[active] == k]
                symbols, block_end, upper, _ = levels[k]
                a, b = x[own], y[own]
                if k + 1 < len(levels):
                    up_a, up_b = upper[a], upper[b]
                    rises = (up_a >= 0) & (up_b >= 0)
                    rises[rises] = levels[k + 1][0][up_a[rises]] == levels[k + 1][0][up_b[rises]]
                else:
                    rises = np.zeros(len(own), dtype=bool)
                same = ~rises & (symbols[a] == symbols[b])
                falls = ~rises & ~same
                if rises.any():
                    x[own[rises]], y[own[rises]] = up_a[rises], up_b[rises]
                    level[own[rises]] = k + 1
                step = np.minimum(block_end[a[same]] - a[same], block_end[b[same]] - b[same])
                x[own[same]] += step
                y[own[same]] += step
                if k:
                    begins = levels[k - 1][3]
                    x[own[falls]], y[own[falls]] = begins[a[falls]], begins[b[falls]]
                    level[own[falls]] = k - 1
                else:
                    length[own[falls]] = a[falls] - begin[own[falls]]
                    level[own[falls]] = -1
            active = active[level[active] >= 0]
        return length


def candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points (and their periods) that may lie in a run: in each run, the first one of its grid is among them.

    ``longest`` is the number of words of the longest text.
    """
    points, periods, n = [], [], 0
    for q in range(1, longest // PERIODS + 1):
        grid = words[::q]
        equal = grid[1:] == grid[:-1]
        at = np.flatnonzero(equal[1:] & equal[:-1]) * q
        for d in {1, q // 3, q // 2, q - 1}:  # more words that must be equal
            at = at[words[at + d] == words[at + d + q]] if len(at) else at
        if len(at):
            points.append(at)
            periods.append(np.full(len(at), q))
            n += len(at)
        if n > TOGETHER:
            yield np.concatenate(points), np.concatenate(periods)
            points, periods, n = [], [], 0
    if n:
        yield np.concatenate(points), np.concatenate(periods)


def stretches(grammar: Grammar, points: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The whole stretches around candidates, as rows of start, end and period, each once.

    Of neighbouring candidates only the first is extended, and then the first beyond what it covers.
    """
    found = []
    while len(points):
        head = np.append(True, (np.diff(points) != periods[1:]) | (np.diff(periods) != 0))
        x, q = points[head], periods[head]
        start, end = x - grammar.before(x, x + q), x + q + grammar.after(x, x + q)
        found.append(np.stack([start, end, q], axis=1))
        covered = points + periods < np.repeat(end, np.diff(np.flatnonzero(np.append(head, True))))
        points, periods = points[~covered & ~head], periods[~covered & ~head]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def find_runs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """All runs of texts, as rows of text, start, length and period, in that order of text, start and period.

    ``words`` are the numbers of all texts' words in a row, ``at`` says where each text's begin, with the end.
    """
    sizes = np.diff(at)
    texts = np.flatnonzero(sizes >= SHORTEST)
    for narrowed in (False, True):  # first which texts have candidates, then their runs
        lengths = sizes[texts]
        first = np.cumsum(lengths + 1) - lengths  # one sign of its own before each text, and one at the end
        total = int(lengths.sum()) + len(texts) + 1
        symbols = int(words.max(initial=0)) + 1 + np.arange(total)
        symbols[spans(first, lengths)] = words[spans(at[texts], lengths)]
        padded = np.append(symbols, symbols[-1] + 1 + np.arange(2))
        longest = int(lengths.max(initial=0))
        if not narrowed:
            points = [p for p, _ in candidates(padded, longest)]
            texts = texts[np.unique(np.searchsorted(first, np.concatenate(points), "right") - 1)] if points else texts[:0]
            if not len(texts):
                return np.zeros((0, 4), np.int64)
    grammar = Grammar(_numbered(symbols))
    found = np.concatenate([stretches(grammar, *c) for c in candidates(padded, longest)] or [np.zeros((0, 3), np.int64)])
    start, end, period = found[long_enough(found)].T
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    text = np.searchsorted(first, start, "right") - 1
    runs = np.stack([texts[text], start - first[text], end - start, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def long_enough(found: np.ndarray) -> np.ndarray:
    """Which stretches are long enough."""
    length = found[:, 1] - found[:, 0]
    return (length >= SHORTEST) & (length >= PERIODS * found[:, 2])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds each text's ``runs`` and the text without their repeats, ``collapsed``.

    A run has ``start``, ``length`` and ``period``, in words (which ASCII white space separates); runs
    are in order of start, then period. ``collapsed`` holds the words, joined by one space, less
    those that any run holds after its first period. Null, empty and blank texts have no runs and
    collapse to nothing; repeated rows are treated alike; columns of these names are replaced.
    """
    added = {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text, GROUP_BYTES):
                rows = texts.cast(pa.large_binary()).to_pylist()
                words, at = WordNumbers().of(rows)
                found = find_runs(words, at)
                of_text, start, length, period = found.T
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, at[of_text] + start + period, 1)
                np.add.at(change, at[of_text] + start + length, -1)
                repeated = np.cumsum(change[:-1]) > 0
                touched = set(of_text.tolist())
                collapsed = [b" ".join(own if i not in touched else [w for w, r in zip(own, repeated[at[i] : at[i + 1]].tolist(), strict=True) if not r]) for i, own in enumerate(map(bytes.split, rows))]
                bounds = np.searchsorted(of_text, np.arange(len(rows) + 1))
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                columns = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return map_batches(docs, run, extended(docs.schema, added))
