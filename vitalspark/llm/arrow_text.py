"""Text columns as flat arrays, so that work on words runs over whole batches at once.

Words are told apart by their bytes and stand as 64-bit hashes. A text that is null
counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 21

_RATIO = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_kept: dict[str, np.ndarray] = {}


def byte_table(outside: bytes | range) -> np.ndarray:
    """Which bytes belong to words, given those that stand between words."""
    table = np.ones(256, dtype=bool)
    table[list(outside)] = False
    return table


#: Words end at ASCII white space.
SPACED = byte_table(b"\t\n\x0b\x0c\r ")
#: Words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = byte_table([b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def strings(column: pa.Array) -> pa.Array:
    """The column as text without nulls."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``strings()`` output in a row, and where each text begins, with the end."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows with at most ``limit`` bytes of text (one row at least), and their texts."""
    texts = strings(batch.column(column))
    ends = raw(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``values[start:end]``, the same wherever the span stands.

    Spans follow one another and none is empty. Each place in a span has a random factor of its
    own; powers of one factor would give some long runs of two letters the same hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    factors = _factors(int(lengths.max()))
    products = np.append(values[starts[0] :] * factors[place], np.uint64(0))
    bounds = np.stack([starts, ends], axis=1).ravel() - starts[0]
    return mixed(np.add.reduceat(products, bounds)[::2] + (ends - starts).astype(np.uint64))


def _factors(n: int) -> np.ndarray:
    if n > SLICE_BYTES:
        return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_RATIO))
    if "factors" not in _kept:
        _kept["factors"] = _factors(SLICE_BYTES + 1)
    return _kept["factors"]


def words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words begin, with the end.

    ``inside`` says which bytes belong to words; ``lower`` lower-cases A-Z.
    """
    data, at = raw(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    if lower:
        data = _LOWER[data]
    word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return span_hashes(_VALUES[data], starts, np.flatnonzero(last) + 1), np.searchsorted(starts, at)


def owners(at: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of the text that it belongs to."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of a flat array by text."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]


def extended(schema, fields: dict[str, str]) -> str:
    """A DataFrame's schema as DDL with more columns, for ``mapInArrow``."""
    own = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields]
    return ", ".join(own + [f"`{k}` {v}" for k, v in fields.items()])


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` by workers that look for this package where the driver has it, unless they have a path of their own."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df.mapInArrow(run, schema)
