"""Writing token sequences in training order, so that training reads its files from front to back.

Every sequence has a global slot: a keyed Feistel permutation of its number, walked along
its cycle until it falls below the number of sequences. Slots are dealt in ranges to shard
files whose records all have the same length, so any slot's place follows from its number.
Documents lie end to end in the sequences of their partition, so hardly any room is left empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import extended, map_batches, mixed, slices
from vitalspark.llm.byte_pairs import read_ranks
from vitalspark.llm.files import place, write_new
from vitalspark.llm.token_lengths import library_encoding
from vitalspark.session import scratch_path

#: Bytes of one sequence in a shard file.
STRIDE = 1024
SHARD_BYTES = 32 << 20
#: Tasks that write shards at most; beyond it, a task writes several, one after the other.
WRITERS = 10_000
#: What ends a document, and fills the last sequence of a partition.
END = b"\xff\xff"
PIECE = ["doc_id", "start", "length", "slot", "offset"]
#: Token bytes dealt out at once.
DEALT_BYTES = 1 << 23
ROUNDS = 4


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Each number's slot: a permutation of 0..n-1 that depends on the key."""
    half = np.uint64(max(1, -(-max(1, n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    left = np.arange(len(slots))
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    while len(left):
        a, b = slots[left] >> half, slots[left] & mask
        for k in keys:
            a, b = b, a ^ (mixed(b + k) & mask)
        slots[left] = a << half | b
        left = left[slots[left] >= n]
    return slots.astype(np.int64)


def token_bytes(docs: DataFrame, path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Adds ``tokens``: each whole text's ids by the vocabulary at ``path``, two bytes each, the lowest first.

    The highest number of that width is no token's id, so that it can end documents.
    """
    docs = docs.drop(tokens)
    vocabulary = read_ranks(path)
    if len(vocabulary) >= 1 << 16:
        raise ValueError(f"{len(vocabulary)} token ids don't fit two bytes")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoding(shared.value)
        for batch in batches:
            for part, texts in slices(batch, text):
                ids = pa.array([np.array(encode(t.as_py()), dtype="<u2").tobytes() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, tokens])

    return map_batches(docs, run, extended(docs.schema, {tokens: "binary"}))


def _cut(sizes: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of these sizes, end to end, cut into sequences: each piece's document, begin and end in the row of all."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    cuts = np.union1d(ends, np.arange(stride, total + 1, stride))
    begins = np.concatenate([[0], cuts[:-1]])[: len(cuts)]
    return np.searchsorted(ends, begins, "right"), begins, cuts


def write_in_order(docs: DataFrame, folder: str, tokens: str = "tokens", doc_id: str = "doc_id", key: int = 0, stride: int = STRIDE, end: bytes = END, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes all tokens as shard files below ``folder`` and returns where each piece of each document lies.

    ``tokens`` is binary: the ids at a fixed width. Documents, each followed by ``end``, lie end to
    end in sequences of ``stride`` bytes (a multiple of the width); the last of a partition is filled
    with ``end``. Rows: ``doc_id``, ``start`` (the piece's place in the document), ``length``, ``slot``
    (of its sequence), ``path`` and ``position``, all in bytes. Null and empty documents are their end
    alone; repeated rows are written each; an empty table gives no rows and no files. As with
    ``zipWithIndex``, the bytes of each partition are counted first, so ``docs`` must give the same
    partitions when read again; a change is noticed and fails the job.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.concat(F.coalesce(tokens, F.lit(b"")), F.lit(end)).alias("tokens"))
    counted = {r.p: -(-r.n // stride) for r in rows.groupBy(F.spark_partition_id().alias("p")).agg(F.sum(F.octet_length("tokens").cast("bigint")).alias("n")).collect()}
    first, total = {}, 0
    for p in sorted(counted):
        first[p], total = total, total + counted[p]
    per_shard = max(1, shard_bytes // stride)
    shards = max(1, -(-total // per_shard))
    per_task = -(-shards // WRITERS)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Whole sequences, and their pieces' ids, starts, begins and ends; what is left waits for more documents."""
        rest, rest_ids, rest_starts, rest_sizes = b"", None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            lengths = pc.binary_length(batch.column("tokens")).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, at = np.cumsum(lengths), 0
            while at < len(batch):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + DEALT_BYTES, "right")))
                part = batch.slice(at, stop - at)
                data = b"".join([rest, *part.column("tokens").to_pylist()])
                ids = part.column("doc_id") if rest_ids is None else pa.concat_arrays([rest_ids, part.column("doc_id")])
                sizes, starts = np.concatenate([rest_sizes, lengths[at:stop]]), np.concatenate([rest_starts, np.zeros(stop - at, np.int64)])
                doc, begin, until = _cut(sizes, stride)
                whole = len(data) // stride * stride
                done = until <= whole
                start = starts[doc] + begin - (np.cumsum(sizes) - sizes)[doc]
                if whole:
                    yield np.frombuffer(data, np.uint8, whole).reshape(-1, stride), ids.take(pa.array(doc[done])), start[done], begin[done], until[done]
                rest, rest_ids, rest_starts, rest_sizes = data[whole:], ids.take(pa.array(doc[~done])), start[~done], (until - begin)[~done]
                at = stop
        if rest:
            filled = (rest + end * stride)[:stride]
            until = np.cumsum(rest_sizes)
            yield np.frombuffer(filled, np.uint8).reshape(1, stride), rest_ids, rest_starts, until - rest_sizes, until

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId()
        codec = pa.Codec("zstd", compression_level=3)
        number, done = first.get(own, 0), 0
        for records, ids, start, begin, until in sequences(batches):
            slots = permuted(number + done + np.arange(len(records)), total, key)
            order = np.argsort(slots)
            shard = slots[order] // per_shard
            bounds = [*np.flatnonzero(np.diff(shard, prepend=-1)), len(order)]
            slot = slots[begin // stride]
            by_slot = np.lexsort((begin, slot))
            piece_bounds = np.searchsorted(slot[by_slot] // per_shard, [*shard[bounds[:-1]], shards])
            fields = [ids, *map(pa.array, (start, until - begin, slot, begin % stride))]
            pieces = pa.StructArray.from_arrays(fields, PIECE).take(pa.array(by_slot))
            packed = [codec.compress(records[order[a:b]].tobytes(), asbytes=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in ((bounds, pa.array(slots[order])), (piece_bounds, pieces))]
            yield pa.RecordBatch.from_arrays([pa.array(shard[bounds[:-1]] // per_task, pa.int32()), pa.array(shard[bounds[:-1]]), *lists, pa.array(packed, pa.binary())], names=["task", "shard", "slots", "pieces", "data"])
            done += len(records)
        if done != counted.get(own, 0):
            raise RuntimeError(f"partition {own} has {done} sequences, {counted.get(own, 0)} when counted: write the documents to a table first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((batch.column("shard")[r].as_py(), batch.slice(r, 1)) for batch in batches for r in range(len(batch)))
        for shard, own in groupby(found, key=itemgetter(0)):
            buffer, pieces = np.zeros((min(per_shard, total - shard * per_shard), stride), dtype=np.uint8), []
            for _, row in own:
                slots = row.column("slots")[0].values.to_numpy() - shard * per_shard
                buffer[slots] = np.frombuffer(pa.decompress(row.column("data")[0].as_buffer(), len(slots) * stride, codec="zstd"), np.uint8).reshape(-1, stride)
                pieces.append(row.column("pieces")[0].values)
            path = write_new(folder, f"shard-{shard:08d}.bin", buffer.tobytes())
            ids, start, length, slot, offset = pa.concat_arrays(pieces).flatten()
            position = (slot.to_numpy() - shard * per_shard) * stride + offset.to_numpy()
            yield pa.RecordBatch.from_arrays([ids, start, length, slot, pa.array([path] * len(ids)), pa.array(position)], names=["doc_id", "start", "length", "slot", "path", "position"])

    piece = f"struct<doc_id:{id_type},start:bigint,length:bigint,slot:bigint,offset:bigint>"
    dealt = map_batches(rows, deal, f"task int, shard bigint, slots array<bigint>, pieces array<{piece}>, data binary")
    by_shard = dealt.repartitionById(-(-shards // per_task), F.col("task")).sortWithinPartitions("shard").drop("task")
    manifest = scratch_path(spark, "training-order")
    map_batches(by_shard, write, f"doc_id {id_type}, start bigint, length bigint, slot bigint, path string, position bigint").write.option("compression", "zstd").parquet(manifest)
    return spark.read.parquet(manifest)


def read_slots(path: str, position: int, n: int, stride: int = STRIDE) -> np.ndarray:
    """``n`` sequences of a shard file from a position on, one row each."""
    system, name = place(path)
    with system.open_input_file(name) as file:
        return np.frombuffer(file.read_at(n * stride, position), dtype=np.uint8).reshape(-1, stride)
