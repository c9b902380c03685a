"""Web pages in WARC archives packed as ZIP files, and reading them back by range.

An archive stores, uncompressed by ZIP, the WARC records (each compressed alone) and an index
of where they lie. A reader finds both through the ZIP directory and reads single records
where they are; nothing is unpacked first.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import map_batches
from vitalspark.llm.files import place, write_new
from vitalspark.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed records of one archive.
ARCHIVE_BYTES = 32 << 20
#: Archive bytes that one task reads in a row.
READ_BYTES = 4 << 20
#: Shorter payloads are always stored, never referred to.
SHORTEST_SHARED = 1000
#: Archived pages carry no capture time of their own.
CAPTURED = "1970-01-01T00:00:00Z"


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds ``payload``, its ``digest``, and ``original``: the page that stores an equal payload, if another does."""
    own = pages.withColumn("payload", F.coalesce(F.col("html"), F.lit("")).cast("binary")).withColumn("digest", F.sha1("payload")).drop("html")
    long = own.filter(F.octet_length("payload") >= SHORTEST_SHARED)
    shared = long.groupBy(F.col("digest").alias("shared")).agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Short payloads have no original; their own ids spread them over the partitions.
    match = F.when(F.octet_length("payload") >= SHORTEST_SHARED, F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    joined = own.withColumn("shared", match).join(shared, "shared", "left")
    return joined.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original"))).drop("shared")


def record(page_id, url: str | None, payload: bytes, digest: str, original) -> bytes:
    """A response record, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def archive(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP file with the records in a row and the index to them."""
    lines, at = [], 0
    for url, data in records:
        lines.append(f"{url} {CAPTURED} {json.dumps({'offset': at, 'length': len(data)})}\n")
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
        packed.writestr(RECORDS, b"".join(data for _, data in records))
        packed.writestr(INDEX, "".join(lines))
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives and returns their paths (``path``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stored() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"path": [write_new(folder, "pages.wacz", archive(held))]})

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                data = record(**row)
                held.append((quote(row["url"] or "about:blank", safe=":/"), data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield stored()
                    held, size = [], 0
        if held:
            yield stored()

    rows = with_originals(pages.select("page_id", "url", "html")).select("page_id", "url", "payload", "digest", "original")
    manifest = scratch_path(pages.sparkSession, "web-archives")
    map_batches(rows, run, "path string").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def members(file) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file: offset and length, by name.

    The directory is found from the file's end, through the ZIP64 records if the plain ones
    are full. Members that ZIP compressed can't be read by range and raise an error.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, found, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, plain, names, extras, comments = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (offset,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = directory[at + 46 + names : at + 46 + names + extras], at + 46 + names + extras + comments
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the fields that are full stand here at 64 bits, in this order
                wide_fields = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(wide_fields) if plain == 0xFFFFFFFF else plain
                packed = next(wide_fields) if packed == 0xFFFFFFFF else packed
                offset = next(wide_fields) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed by ZIP and can't be read by range")
        own_names, own_extras = struct.unpack("<HH", file.read_at(4, offset + 26))
        found[name] = (offset + 30 + own_names + own_extras, packed)
    return found


def locate_records(paths: DataFrame) -> DataFrame:
    """Where every record lies: ``path``, ``offset`` and ``length`` in the archive file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, name = place(uri)
                with system.open_input_file(name) as file:
                    inside = members(file)
                    base, (at, n) = inside[RECORDS][0], inside[INDEX]
                    entries = [json.loads(line[line.index(b"{") :]) for line in file.read_at(n, at).splitlines()]
                yield pa.RecordBatch.from_pydict({"path": pa.array([uri] * len(entries), pa.string()), "offset": pa.array([base + e["offset"] for e in entries], pa.int64()), "length": pa.array([e["length"] for e in entries], pa.int64())})

    return map_batches(paths.select("path"), run, "path string, offset bigint, length bigint")


def parsed(data: bytes) -> dict:
    """A record's headers (by lower-case name), the HTTP headers in its block, and the payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")

    def fields(text: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode().split("\r\n")[1:])}

    warc = fields(head)
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return {"warc": warc, "http": fields(http), "payload": payload}


def read_records(located: DataFrame) -> DataFrame:
    """Reads records by range: ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest``, ``payload_bytes``, ``payload``.

    A revisit record has no payload; digest and length are those of the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, object] = ("", None)
        for batch in batches:
            for start in range(0, len(batch), 256):
                out = []
                for uri, offset, length in zip(*(batch.slice(start, 256).column(c).to_pylist() for c in ("path", "offset", "length")), strict=True):
                    if opened[0] != uri:
                        system, name = place(uri)
                        opened = (uri, system.open_input_file(name))
                    r = parsed(opened[1].read_at(length, offset))
                    revisit = r["warc"]["warc-type"] == "revisit"
                    out.append((r["warc"]["warc-record-id"], r["warc"]["warc-type"], r["warc"].get("warc-refers-to"), r["warc"]["warc-target-uri"], r["warc"]["warc-payload-digest"], int(r["http"]["content-length"]), None if revisit else r["payload"]))
                names = ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, zip(*out, strict=True), strict=True)], names=names)

    # The rows are small but what they name is not, so the number of tasks is given.
    tasks = int(located.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = located.repartition(tasks, "path", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("path", "offset")
    return map_batches(ordered, run, "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary")
