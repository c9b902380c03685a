"""Access-code rules on small ledgers built here (all ids and codes are made up)."""

import datetime as dt
import math
import re

import pytest
from datetime import datetime

from pyspark.sql import functions as F

from vitalspark.functions.text import normalize_code
from vitalspark.operators import codes as C

LEDGER_SCHEMA = (
    "store_id string, id string, seq long, code string, patient_id string, patient_label string, "
    "created_at timestamp, expires_at timestamp, revoked boolean, redeemed_at timestamp"
)
ATTEMPT_SCHEMA = (
    "store_id string, attempt_id long, attempted_at timestamp, consent boolean, device_id string, raw_code string"
)
T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 1, 10)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _attempts(spark, rows):
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)


def test_normalize_removes_javascript_white_space_but_not_nel(spark):
    df = spark.createDataFrame(
        [(" sc-abcd-efgh ",), ("﻿SC-ABCD\tEFGH",), ("sc-abcd-efgh\u0085",)], "raw string"
    )
    got = [r[0] for r in df.select(normalize_code("raw")).collect()]
    assert got == ["SC-ABCD-EFGH", "SC-ABCDEFGH", "SC-ABCD-EFGH\u0085"]


def test_redemption_outcomes(spark):
    ledger = _ledger(spark, [
        ("s1", "a", 1, "SC-AAAA-AAAA", None, "Patient", T0, T1, False, None),
        ("s1", "b-old", 1, "SC-BBBB-BBBB", None, "Patient", T0, T1, False, None),
        ("s1", "b-new", 2, "SC-BBBB-BBBB", None, "Patient", T0, T1, True, None),
        ("s1", "c", 3, "SC-CCCC-CCCC", None, "Patient", T0, T1, False, None),
        ("s1", "d", 4, "SC-DDDD-DDDD", None, "Patient", T0, None, False, None),
        ("s2", "e", 1, "SC-EEEE-EEEE", None, "Patient", T0, T1, False, None),
    ])
    attempts = _attempts(spark, [
        ("s1", 1, datetime(2024, 1, 2), True, "dev1", "sc-aaaa-aaaa "),   # redeemed (first eligible)
        ("s1", 2, datetime(2024, 1, 2), True, "dev2", "SC-AAAA-AAAA"),    # same instant, higher id: used
        ("s1", 3, datetime(2024, 1, 3), False, "dev3", "SC-AAAA-AAAA"),   # consent first
        ("s1", 4, datetime(2024, 1, 3), True, "dev4", "SC-BBBB-BBBB"),    # newest row is revoked
        ("s1", 5, T1, True, "dev5", "SC-CCCC-CCCC"),                       # expiry is exclusive
        ("s1", 6, datetime(2024, 1, 3), True, "dev6", "SC-DDDD-DDDD"),    # null expiry counts as expired
        ("s1", 7, datetime(2024, 1, 3), True, "dev7", "SC-EEEE-EEEE"),    # other clinic's code
        ("s1", 8, datetime(2024, 1, 3), True, "dev8", None),               # nothing typed
    ])
    got = {r.attempt_id: (r.outcome, r.code_id)
           for r in C.decide_redemptions(attempts, ledger).collect()}
    assert got == {
        1: ("redeemed", "a"),
        2: ("no_longer_valid", "a"),
        3: ("consent_required", None),
        4: ("no_longer_valid", "b-new"),
        5: ("no_longer_valid", "c"),
        6: ("no_longer_valid", "d"),
        7: ("not_found", None),
        8: ("not_found", None),
    }


def test_status_precedence_and_exclusive_expiry(spark):
    ledger = _ledger(spark, [
        ("s1", "r", 1, "X1", None, "Patient", T0, T1, True, T0),
        ("s1", "d", 2, "X2", None, "Patient", T0, T0, False, T0),
        ("s1", "e", 3, "X3", None, "Patient", T0, T1, False, None),
        ("s1", "n", 4, "X4", None, "Patient", T0, None, False, None),
        ("s1", "a", 5, "X5", None, "Patient", T0, datetime(2024, 2, 1), False, None),
    ])
    as_of = F.lit(T1).cast("timestamp")
    got = {r.id: r.status for r in C.with_status(ledger, as_of).collect()}
    assert got == {"r": "Revoked", "d": "Redeemed", "e": "Expired", "n": "Expired", "a": "Active"}


def test_revoke_is_idempotent_and_ignores_unknown_ids(spark):
    ledger = _ledger(spark, [
        ("s1", "a", 1, "X1", None, "Patient", T0, T1, False, None),
        ("s1", "b", 2, "X2", None, "Patient", T0, T1, False, T0),
    ])
    revocations = spark.createDataFrame(
        [("s1", "b"), ("s1", "b"), ("s1", "zzz"), ("s2", "a")], "store_id string, code_id string"
    )
    got = {r.id: r.revoked for r in C.revoke(ledger, revocations).collect()}
    assert got == {"a": False, "b": True}


def test_purge_removes_only_named_stores(spark):
    ledger = _ledger(spark, [
        ("s1", "a", 1, "X1", None, "Patient", T0, T1, False, None),
        ("s2", "b", 1, "X2", None, "Patient", T0, T1, False, None),
    ])
    stores = spark.createDataFrame([("s1",)], "store_id string")
    assert [r.id for r in C.purge(ledger, stores).collect()] == ["b"]


def _guessing_brute_force(rows, hours=24, threshold=3):
    by_device = {}
    for store, device, at in rows:
        by_device.setdefault((store, device), []).append(at)
    out = {}
    for key, times in by_device.items():
        window = max(sum(1 for u in times if t - dt.timedelta(hours=hours) <= u <= t) for t in times)
        if window >= threshold:
            out[key] = (window, len(times), min(times), max(times))
    return out


def test_guessing_devices_against_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    # Made-up attempts: a busy device over several days, ties at one instant, a
    # miss exactly 24 hours after another (inside the window), and quiet devices.
    rows = [("s1", "bot", base + dt.timedelta(minutes=37 * i)) for i in range(200)]
    rows += [("s1", "tied", base)] * 3
    rows += [("s1", "edge", base), ("s1", "edge", base + dt.timedelta(hours=12)),
             ("s1", "edge", base + dt.timedelta(hours=24))]
    rows += [("s1", "late", base), ("s1", "late", base + dt.timedelta(hours=12)),
             ("s1", "late", base + dt.timedelta(hours=24, seconds=1))]
    rows += [("s2", "bot", base + dt.timedelta(days=d)) for d in range(5)]
    decided = spark.createDataFrame(
        [(i, s, d, t, True, C.NOT_FOUND) for i, (s, d, t) in enumerate(rows)]
        + [(10_000, "s1", "bot", base, False, C.CONSENT_REQUIRED)],
        "attempt_id long, store_id string, device_id string, attempted_at timestamp, consent boolean, outcome string",
    )
    got = {(r.store_id, r.device_id): (r.max_in_24h, r.not_found, r.first_at, r.last_at)
           for r in C.guessing_devices(decided).collect()}
    assert got == _guessing_brute_force(rows)
    assert ("s1", "late") not in got and got[("s1", "edge")][0] == 3


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_export_loads_back_in_order(spark, data_root, folder_name):
    from vitalspark.plans import access
    from vitalspark.sources.payloads import load_code_lists

    folder = f"{data_root}/{folder_name}"
    ledger = access._ledger(spark, folder)
    exported = access.code_ledger_export(spark, folder)
    loaded, rejects = load_code_lists(exported.select("store_id", "payload"))
    assert rejects.count() == 0
    fields = ["id", "code", "patient_label", "created_at", "expires_at", "revoked", "redeemed_at"]

    def newest_first(df):
        # Millisecond precision, as browsers store times.
        df = df.select("store_id", "seq", *[F.date_trunc("millisecond", c).alias(c) if c.endswith("_at") else c
                                            for c in fields])
        out = {}
        for r in df.collect():
            out.setdefault(r.store_id, []).append(r)
        return {s: [tuple(r[f] for f in fields) for r in sorted(rows, key=lambda r: (-r.seq, r.id))]
                for s, rows in out.items()}

    assert newest_first(loaded) == newest_first(ledger)
    counts = {r.store_id: r.n_codes for r in exported.collect()}
    assert counts == {r.store_id: r["count"] for r in ledger.groupBy("store_id").count().collect()}


JS_WHITE = "\t\n\x0b\x0c\r       　﻿" + "".join(
    chr(c) for c in range(0x2000, 0x200B)
)


def _js_number(text):
    t = text.strip(JS_WHITE)
    if t == "":
        return 0.0
    if re.fullmatch(r"[+-]?(Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)", t):
        return float(t)
    for prefix, base in (("0x", 16), ("0o", 8), ("0b", 2)):
        if t[:2].lower() == prefix and len(t) > 2:
            try:
                return float(int(t[2:], base))
            except ValueError:
                return math.nan
    return math.nan


def test_issue_requests_read_like_a_browser(spark):
    at = datetime(2024, 3, 1, 9, 30, 15, 123456)
    # Made-up requests: validity texts as typed into a form, labels with odd spacing.
    texts = ["7", " 30 ", "", "0", "NaN", "7d", "0x10", "0o7", "0b11", "1e1", ".5", "0.5", "-3", "1.5",
             "Infinity", "-Infinity", "+2", "1e400", "3e10", "  4 ﻿", "0x", "--1", "1_000", "\u00855"]
    labels = [None, "", "  ", " Ann﻿", "\u0085Bo", " Chi Lee ", "Dee"]
    rows = [(i, "s1", f"p{i}", labels[i % len(labels)], t, at) for i, t in enumerate(texts)]
    requests = spark.createDataFrame(
        rows, "request_id long, store_id string, patient_id string, patient_label string, "
              "validity_days string, requested_at timestamp")
    got = {r.request_id: r for r in C.read_issue_requests(requests).collect()}
    created_ms = int(datetime(2024, 3, 1, 9, 30, 15, 123000).timestamp() * 1000)
    for i, text in enumerate(texts):
        n = _js_number(text)
        defaulted = math.isnan(n) or n == 0
        days = max(14.0 if defaulted else n, 1.0)
        rejected = math.isinf(days) or abs(created_ms + math.floor(days * 86_400_000)) > 8_640_000_000_000_000
        label = (labels[i % len(labels)] or "").strip(JS_WHITE) or "Patient"
        r = got[i]
        assert (r.days, r.days_defaulted, r.days_raised, r.rejected) == (
            days, defaulted, (not defaulted) and n < 1, rejected), text
        assert r.validity_ms == (None if rejected else math.floor(days * 86_400_000)), text
        assert (r.label, r.label_defaulted) == (label, label == "Patient" and labels[i % len(labels)] != "Patient")


def test_parts_of_an_export_join_to_the_whole(spark, small):
    codes = spark.read.parquet(f"{small}/code_ledger.parquet")
    whole = {r.store_id: (r.payload, r.n_codes) for r in C.export_lists(codes).collect()}
    parts = sorted(map(tuple, C.export_parts(codes, part_codes=7).collect()))
    joined = {}
    for store, part, payload, n in parts:
        text, total = joined.get(store, ("", 0))
        joined[store] = (text + payload, total + n)
        assert n <= 7
    assert joined == whole and len(parts) > len(whole)
