"""Packing documents into training sequences of one length, without padding.

Harmonic packing: a document's tail of r tokens falls in the class k = capacity // r, and
k tails of that class always fit one sequence. So sequences are filled by counting alone,
by each worker on its own. What room they leave is then filled with the documents of the
emptiest sequences, cut to size.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vitalspark.llm.arrow_text import map_batches, slices
from vitalspark.llm.word_tokens import spans, word_tokens

CAPACITY = 2048
#: Bytes of text packed together; a longer document is packed alone.
GROUP_BYTES = 8 << 20
#: Sequences that a task can number.
_NUMBERED = 1 << 33


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Where each piece of documents of these sizes goes: rows of document, start, length, sequence, offset.

    Rows are in the order of sequences and offsets. Each sequence holds ``capacity`` tokens,
    but for the last few, whose lengths are the powers of two that the rest is made of.
    ``capacity`` is a power of two. Most documents shorter than it stay whole.
    """
    whole, tail = sizes // capacity, sizes % capacity
    n_whole = int(whole.sum())
    piece = np.arange(n_whole) - np.repeat(np.cumsum(whole) - whole, whole)
    placed = [_rows(np.repeat(np.arange(len(sizes)), whole), piece * capacity, capacity, np.arange(n_whole), 0)]

    docs = np.flatnonzero(tail)
    docs = docs[np.argsort(-tail[docs], kind="stable")]  # by class, and the longest of a class first
    lengths = tail[docs]
    kind = capacity // np.maximum(lengths, 1)
    first = np.searchsorted(kind, kind)
    bin_of = (np.arange(len(docs)) - first) // kind
    complete = bin_of < (np.searchsorted(kind, kind, "right") - first) // kind
    opens = complete & ((np.arange(len(docs)) - first) % kind == 0)
    bin_of = np.where(complete, np.cumsum(opens) - 1, -1)

    filled = np.bincount(bin_of[complete], lengths[complete], int(opens.sum())).astype(np.int64)
    kept = min(len(filled), int(lengths.sum()) // capacity)
    rank = np.empty(len(filled), dtype=np.int64)
    rank[np.argsort(-filled, kind="stable")] = np.arange(len(filled))
    target = np.where(complete, rank[bin_of] if len(rank) else -1, -1)
    stays = complete & (target < kept)

    order = np.flatnonzero(stays)[np.argsort(target[stays], kind="stable")]
    room = capacity - np.sort(filled)[::-1][:kept]
    before = np.cumsum(lengths[order]) - lengths[order]
    offset = before - before[np.searchsorted(target[order], target[order])]
    placed.append(_rows(docs[order], whole[docs[order]] * capacity, lengths[order], n_whole + target[order], offset))

    rest = np.flatnonzero(~stays)
    left = int(lengths[rest].sum() - room.sum())
    powers = [1 << b for b in reversed(range(capacity.bit_length() - 1)) if left % capacity >> b & 1]
    slots = np.concatenate([room, np.full(left // capacity, capacity), powers]).astype(np.int64)
    slot_ends, doc_ends = np.cumsum(slots), np.cumsum(lengths[rest])
    ends = np.union1d(slot_ends, doc_ends)
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    slot, doc = np.searchsorted(slot_ends, starts, "right"), np.searchsorted(doc_ends, starts, "right")
    taken = np.concatenate([capacity - room, np.zeros(len(slots) - kept, np.int64)])
    begin = starts - (doc_ends - lengths[rest])[doc]
    placed.append(_rows(docs[rest][doc], whole[docs[rest][doc]] * capacity + begin, ends - starts, n_whole + slot, taken[slot] + starts - (slot_ends - slots)[slot]))

    pieces = np.concatenate(placed)
    return pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]


def _rows(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns), axis=1).astype(np.int64)


def packed_sequences(docs: DataFrame, path: str, end_id: int, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """One row per training sequence, with all tokens of all documents, each in exactly one place.

    - ``sequence_id``: unique, but not gapless
    - ``tokens``: the ids, four bytes each, the lowest first
    - ``pieces``: what the sequence holds, in order: ``doc_id``, ``start`` (the document's ids
      before the piece), ``length``, ``offset`` (in the sequence) and ``doc_tokens`` (of the
      whole document)

    A document is its ids by the vocabulary at ``path`` (see ``WordTokens``), then ``end_id``;
    null and empty texts are that id alone. Repeated rows are packed each. An empty table gives
    no sequences. Sequences have ``capacity`` ids, the last of each group of documents fewer
    (a power of two), so none needs padding.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = word_tokens(path, shared.value), TaskContext.get().partitionId() * _NUMBERED
        for batch in batches:
            for part, texts in slices(batch, "text", GROUP_BYTES):
                ids, at = own.encode(texts.cast(pa.large_binary()).to_pylist())
                ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
                sizes = np.diff(at)
                doc, start, length, sequence, offset = pack(sizes, capacity).T
                first = np.flatnonzero(np.diff(sequence, prepend=-1))
                tokens = ids[spans(at[doc] + start, length)].astype("<u4")
                ends = np.append(offset[first[1:] - 1] + length[first[1:] - 1], offset[-1] + length[-1])
                bounds = pa.py_buffer(np.concatenate([[0], np.cumsum(ends * 4)]).astype(np.int64))
                fields = [part.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length, offset, sizes[doc]))]
                pieces = pa.StructArray.from_arrays(fields, ["doc_id", "start", "length", "offset", "doc_tokens"])
                columns = [
                    pa.array(number + np.arange(len(first))),
                    pa.Array.from_buffers(pa.large_binary(), len(first), [None, bounds, pa.py_buffer(tokens)]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pieces),
                ]
                number += len(first)
                yield pa.RecordBatch.from_arrays(columns, names=["sequence_id", "tokens", "pieces"])

    piece = f"struct<doc_id:{id_type},start:bigint,length:bigint,offset:bigint,doc_tokens:bigint>"
    return map_batches(rows, run, f"sequence_id bigint, tokens binary, pieces array<{piece}>")
