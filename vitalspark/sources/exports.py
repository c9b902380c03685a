"""Reading the ``export.xml`` files that patients upload.

Each file is one XML document with a ``Record`` element for each sample. Spark's own XML source
returns the records before a cut as if nothing were missing, so files are parsed here, in the
tasks that hold them: first checked to the end, then read record by record, so that memory does
not grow with the number of records.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.shipping import ship_by_value

ROOT = "HealthData"
#: Attributes of a record, and the columns they become.
ATTRIBUTES = {"type": "record_type", "sourceName": "source_name", "unit": "unit", "startDate": "start_date", "endDate": "end_date", "value": "value"}
COLUMNS = ["upload_id", "patient_id", *ATTRIBUTES.values(), "export_date", "unreadable"]

EMPTY, CUT_OFF, OTHER_DOCUMENT, NOT_XML = "empty", "cut_off", "other_document", "not_xml"
#: What the parser says of a document that ends too early.
_ENDED_EARLY = {expat.errors.codes[e] for e in (
    expat.errors.XML_ERROR_NO_ELEMENTS, expat.errors.XML_ERROR_UNCLOSED_TOKEN,
    expat.errors.XML_ERROR_PARTIAL_CHAR, expat.errors.XML_ERROR_UNCLOSED_CDATA_SECTION,
)}
#: Characters parsed, and records returned, at once.
_PIECE, _RECORDS = 1 << 20, 20_000


def unreadable_reason(content: str | None) -> str | None:
    """Why a file can't be read as a health export, or None: it is well-formed and has the right root."""
    if not content or not content.lstrip("\ufeff \t\r\n"):
        return EMPTY
    roots: list[str] = []
    parser = expat.ParserCreate()

    def root(name: str, _attributes: dict[str, str]) -> None:
        roots.append(name)
        parser.StartElementHandler = None

    parser.StartElementHandler = root
    try:
        for start in range(0, len(content), _PIECE):
            parser.Parse(content[start:start + _PIECE], False)
        parser.Parse("", True)
    except expat.ExpatError as error:
        if roots and roots[0] != ROOT:
            return OTHER_DOCUMENT
        return CUT_OFF if error.code in _ENDED_EARLY else NOT_XML
    return None if roots[0] == ROOT else OTHER_DOCUMENT


def records_in(content: str) -> Iterator[list[tuple[str | None, ...]]]:
    """The attributes of every record of a readable file, at any depth, and the date of the export."""
    found: list[tuple[str | None, ...]] = []
    exported: list[str | None] = [None]

    def element(name: str, attributes: dict[str, str]) -> None:
        if name == "Record":
            found.append((*map(attributes.get, ATTRIBUTES), exported[0]))
        elif name == "ExportDate":
            exported[0] = attributes.get("value")

    parser = expat.ParserCreate()
    parser.StartElementHandler = element
    for start in range(0, len(content), _PIECE):
        parser.Parse(content[start:start + _PIECE], False)
        while len(found) >= _RECORDS:
            yield found[:_RECORDS]
            del found[:_RECORDS]
    parser.Parse("", True)
    if found:
        yield found


def read_exports(files: DataFrame) -> DataFrame:
    """Raw health records from whole export files (``upload_id``, ``patient_id``, ``content``).

    A readable file gives a row for each of its ``Record`` elements, with the columns of the
    ``health_records`` table; a missing attribute is null. An unreadable one gives a single row with
    the reason in ``unreadable``: ``empty``, ``cut_off``, ``other_document`` or ``not_xml``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * len(COLUMNS)
        for batch in batches:
            for i in range(len(batch)):
                upload, patient, content = (column[i].as_py() for column in batch.columns)
                reason = unreadable_reason(content)
                pieces = records_in(content) if reason is None else [[(None,) * (len(ATTRIBUTES) + 1)]]
                for rows in pieces:
                    n = len(rows)
                    columns = [[upload] * n, [patient] * n, *zip(*rows, strict=True), [reason] * n]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=COLUMNS)

    return files.select("upload_id", "patient_id", "content").mapInArrow(parse, ", ".join(f"{c} string" for c in COLUMNS))


def readable(parsed: DataFrame) -> DataFrame:
    """The records of readable files."""
    return parsed.filter(F.col("unreadable").isNull()).drop("unreadable")


def unreadable(parsed: DataFrame) -> DataFrame:
    """Files set aside, with the reason."""
    return parsed.filter(F.col("unreadable").isNotNull()).select("upload_id", "patient_id", F.col("unreadable").alias("reason"))


def export_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The files below a folder that a manifest lists (``path``, ``upload_id``, ``patient_id``), for ``read_exports``.

    ``path`` is a file's path below the folder. A listed file that isn't there has null content, so it
    is set aside as empty. A file is one value, of 2 GB at most.
    """
    texts = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml").text(folder, wholetext=True)
    found = texts.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("content"))
    below = F.substring_index("file", f"/{folder.rstrip('/').rpartition('/')[2]}/", -1)
    return manifest.join(found.select(F.url_decode(below).alias("path"), "content"), "path", "left").select("upload_id", "patient_id", "content")


ship_by_value(__name__)
