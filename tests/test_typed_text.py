"""Numbers, labels, codes and payloads as a browser reads them, at their edges (made-up input)."""

import math

from pyspark.sql import functions as F

from vitalspark.functions.numbers import is_plain_decimal, js_number
from vitalspark.functions.text import is_well_formed_code, js_trim
from vitalspark.sources.payloads import load_code_lists


def values(spark, column, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", column(F.col("t")).alias("v")).collect()
    return [r.v for r in sorted(rows)]


def test_numbers(spark):
    typed = ["0x1FFFFFFFFFFFFFFFFF", "0x10", "0b101", "0o17", " 30 ", "", "1e1", "-5"]
    assert values(spark, js_number, typed) == [float(0x1FFFFFFFFFFFFFFFFF), 16.0, 5.0, 15.0, 30.0, 0.0, 10.0, -5.0]
    assert all(math.isnan(v) for v in values(spark, js_number, ["5\x85", "7d", None, "0x", "0b2"]))


def test_plain_decimals_are_whole_and_finite(spark):
    assert values(spark, is_plain_decimal, ["58", "42.5", "58\n", "9" * 400, None]) == [True, True, False, False, False]


def test_only_browser_white_space_is_trimmed(spark):
    assert values(spark, js_trim, [" Ann \x85", "\ufeffAnn\u3000"]) == ["Ann \x85", "Ann"]
    assert values(spark, is_well_formed_code, ["SC-ABCD-2345", "SC-ABCD-2345\n"]) == [True, False]


def test_text_after_a_code_list_rejects_it(spark):
    one = '[{"id":"a","code":"SC-ABCD-2345","patientLabel":"x","createdAt":"2024-01-01T00:00:00.000Z","expiresAt":"2024-02-01T00:00:00.000Z","revoked":false,"redeemedAt":null}]'
    rows = [("s1", one), ("s2", one + ",0]garbage"), ("s3", one + "}"), ("s4", f" {one} ")]
    codes, rejects = load_code_lists(spark.createDataFrame(rows, "store_id string, payload string"))
    assert sorted(r.store_id for r in codes.collect()) == ["s1", "s4"]
    assert sorted((r.store_id, r.reason) for r in rejects.collect()) == [("s2", "not_json"), ("s3", "not_json")]
