"""Reading uploaded export files: the same samples as from raw records, and damaged files set aside."""

import os
import re
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import pytest
from pyspark.sql import functions as F

from vitalspark.operators import ingest
from vitalspark.plans import health
from vitalspark.sources import exports

NAMES = {column: attribute for attribute, column in exports.ATTRIBUTES.items()}


def element(row):
    return "<Record " + " ".join(f"{a}={quoteattr(row[c])}" for c, a in NAMES.items() if row[c] is not None) + "/>"


def document(body):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<HealthData locale="en_US">\n{body}\n</HealthData>\n'


def samples(df):
    return sorted(map(repr, df.select(*ingest.SAMPLE_COLUMNS).collect()))


def test_records_written_as_xml_give_the_same_samples(spark, small):
    records = spark.read.parquet(f"{small}/health_records.parquet").limit(4000)
    files = {}
    for row in records.collect():
        files.setdefault((row.upload_id, row.patient_id), []).append(element(row))
    # Made up for the test: half of each file's records lie deeper, and one file comes twice.
    rows = [(u, p, document("\n".join(own[::2]) + "<Correlation><Record/>" + "".join(own[1::2]) + "</Correlation>")) for (u, p), own in files.items()]
    table = spark.createDataFrame([*rows, ("~again", rows[0][1], rows[0][2])], "upload_id string, patient_id string, content string")
    assert samples(ingest.ingest(exports.readable(exports.read_exports(table)))) == samples(ingest.ingest(records))


WHOLE = document('<ExportDate value="2024-01-02 00:00:00 +0000"/><Record type="x" sourceName="A &amp; B&#160;" value="1"><Note/></Record>')


@pytest.mark.parametrize(("content", "reason"), [
    # Damaged files, made up for the test.
    (None, "empty"), ("", "empty"), ("\ufeff \n", "empty"),
    (WHOLE[:-8], "cut_off"), (WHOLE[: WHOLE.index("value=\"1")], "cut_off"), (WHOLE[: WHOLE.index("</HealthData")], "cut_off"),
    ("<ClinicalDocument/>", "other_document"), ("<ClinicalDocument>", "other_document"),
    ("PK\x03\x04", "not_xml"), (WHOLE.replace("&amp;", "&"), "not_xml"), ("\ufeff\ufeff" + WHOLE, "not_xml"), (WHOLE + "x", "not_xml"),
    (WHOLE, None), ("\ufeff" + WHOLE, None), (WHOLE.replace("\n", "\r\n"), None), (document(""), None),
])
def test_damaged_files_are_told_apart(content, reason):
    assert exports.unreadable_reason(content) == reason


def test_attributes_are_resolved():
    assert [r for piece in exports.records_in(WHOLE) for r in piece] == [("x", "A & B\xa0", None, None, None, "1", "2024-01-02 00:00:00 +0000")]


def test_long_files_come_in_pieces():
    content = document("".join(f'<Record value="{i}"/>' for i in range(70_000)))
    pieces = list(exports.records_in(content))
    assert max(map(len, pieces)) <= 20_000 and [int(r[5]) for p in pieces for r in p] == list(range(70_000))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_files_agree_with_another_parser(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "export_files.parquet"))
    expected, damaged = [], set()
    for row in table.collect():
        try:
            root = ElementTree.fromstring(re.sub("^\ufeff", "", row.content or ""))
        except ElementTree.ParseError:
            root = None
        if root is None or root.tag != "HealthData":
            damaged.add(row.upload_id)
            continue
        expected += [(row.upload_id, row.patient_id, *(r.get(a) for a in NAMES.values())) for r in root.iter("Record")]
    parsed = exports.read_exports(table).cache()
    found = exports.readable(parsed).select("upload_id", "patient_id", *NAMES).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.upload_id for r in exports.unreadable(parsed).collect()} == damaged and damaged


def test_files_are_written_as_tables_from_a_folder(spark, tmp_path):
    good = document('<Record type="HKQuantityTypeIdentifierStepCount" startDate="2024-03-01 10:00:00 +0100" endDate="2024-03-01 10:05:00 +0100" value="7"/>'
                    '<Record type="HKQuantityTypeIdentifierStepCount" startDate="yesterday" endDate="2024-03-01 10:05:00 +0100" value="7"/>')
    (tmp_path / "in/a b").mkdir(parents=True)
    (tmp_path / "in/a b/export.xml").write_text(good)
    (tmp_path / "in/cut.xml").write_text(good[:-20])  # made up for the test
    manifest = spark.createDataFrame([("a b/export.xml", "u1", "p1"), ("cut.xml", "u2", "p1"), ("missing.xml", "u3", "p2")], "path string, upload_id string, patient_id string")
    files = exports.export_files(spark, str(tmp_path / "in"), manifest)
    paths = health.write_export_files(exports.read_exports(files), str(tmp_path / "out"))
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert [(r.upload_id, r.value, str(r.month)) for r in tables["samples"].collect()] == [("u1", 7.0, "2024-03-01")]
    assert {(r.upload_id, r.reason) for r in tables["unreadable"].collect()} == {("u2", "cut_off"), ("u3", "empty")}
    assert [(r.upload_id, r.reason) for r in tables["quarantine"].select("upload_id", F.col("reason")).collect()] == [("u1", "bad_date")]
