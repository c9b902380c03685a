"""Stream jobs on small made-up arrivals: ordering, lateness, repeats and restarts."""

import json
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.operators import codes as C
from vitalspark.operators import ingest as I
from vitalspark.operators import signals as G
from vitalspark.streaming import changes, commands, days, redemptions, uploads
from vitalspark.streaming.runner import append_to_table
from vitalspark.streaming.sources import read_stream
from vitalspark.streaming.waiting import Waiting

LOG_SCHEMA = (
    "store_id string, cmd_id long, cmd_at timestamp, op string, code_id string, code string, "
    "patient_id string, patient_label string, expires_at timestamp, device_id string, consent boolean"
)
T = datetime(2024, 3, 1, 9)


def _at(hours):
    return T + timedelta(hours=hours)


def _write_arrivals(spark, folder, batches, schema):
    """Each batch becomes one file, named so that later batches sort later."""
    import os
    import time

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        for name in os.listdir(f"{folder}/b{i:03d}"):
            if name.startswith("part-"):
                os.utime(f"{folder}/b{i:03d}/{name}", (time.time(), 1_700_000_000 + i))
    return f"{folder}/*/part-*"


def _issue(i, at, code_id, code, expires):
    return ("s1", i, at, "issue", code_id, code, None, "Patient", expires, None, None)


def _redeem(i, at, code, device, consent=True, store="s1"):
    return (store, i, at, "redeem", None, code, None, None, None, device, consent)


def test_commands_exactly_three_days_late_still_count(spark, tmp_path):
    week = _at(24 * 30)
    arrivals = [
        [_issue(1, _at(0), "c1", "SC-AAAA-AAAA", week), _issue(2, _at(0), "c2", "SC-BBBB-BBBB", week), _redeem(9, _at(24), "SC-AAAA-AAAA", "d9")],
        [_issue(10, _at(96), "c3", "SC-CCCC-CCCC", week)],
        [_redeem(3, _at(24), "SC-AAAA-AAAA", "d3")],  # exactly three days behind, and before command 9
        [("s1", 4, _at(50), "revoke", "c2", None, None, None, None, None, None), _redeem(5, _at(51), "SC-BBBB-BBBB", "d5")],
        [("zz", 11, _at(24 * 60), "purge", None, None, None, None, None, None, None)],  # made up to move the watermark
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for number, rows in enumerate(arrivals):
        stream = read_stream(spark, _arrive(spark, source, number, rows, LOG_SCHEMA))
        append_to_table(commands.redeem_outcomes(stream, buckets=2), out, str(tmp_path / "ck"), available_now=True).awaitTermination()
    got = {r.cmd_id: (r.outcome, r.code_id) for r in spark.read.parquet(out).collect()}
    assert got == {3: ("redeemed", "c1"), 9: ("no_longer_valid", "c1"), 5: ("no_longer_valid", "c2")}


def test_attempts_in_several_arrivals_equal_the_batch(spark, tmp_path):
    """Attempts up to exactly a day late, repeated, and across restarts."""
    ledger = spark.createDataFrame(
        [("s1", f"c{i}", i, code, None, "Patient", _at(-99), _at(24 * 30), False, None) for i, code in enumerate(["SC-AAAA-AAAA", "SC-BBBB-BBBB"])],
        "store_id string, id string, seq long, code string, patient_id string, patient_label string, created_at timestamp, expires_at timestamp, revoked boolean, redeemed_at timestamp",
    )
    schema = "store_id string, attempt_id long, device_id string, raw_code string, consent boolean, attempted_at timestamp"

    def attempt(i, hours, code, consent=True):
        return ("s1", i, f"d{i}", code, consent, _at(hours))

    arrivals = [
        [attempt(5, 10, "sc-aaaa-aaaa"), attempt(6, 34, "SC-BBBB-BBBB", consent=False)],
        [attempt(1, 10, "SC-AAAA-AAAA"), attempt(5, 10, "sc-aaaa-aaaa")],  # exactly a day behind, and a copy
        [attempt(7, 40, "SC-BBBB-BBBB"), attempt(8, 39, "SC-BBBB-BBBB"), attempt(9, 41, "nothing")],
        [("zz", 99, "made up", "", False, _at(24 * 60))],  # made up to move the watermark
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for number, rows in enumerate(arrivals):
        stream = read_stream(spark, _arrive(spark, source, number, rows, schema))
        append_to_table(redemptions.redemption_outcomes(stream, ledger), out, str(tmp_path / "ck"), available_now=True).awaitTermination()
    columns = ["attempt_id", "outcome", "code_id"]
    expected = C.decide_redemptions(spark.createDataFrame(sum(arrivals[:3], []), schema).dropDuplicates(["attempt_id"]), ledger)
    assert sorted(map(tuple, spark.read.parquet(out).select(columns).collect())) == sorted(map(tuple, expected.select(columns).collect()))


class _Handle:
    """Stands in for a key's state and counts what is written to it."""

    def __init__(self):
        self.parcels, self.timers = [], []

    def getListState(self, name, schema):
        return self

    def registerTimer(self, at):
        self.timers.append(at)

    def appendValue(self, value):
        self.parcels.append(value)

    def put(self, values):
        self.parcels = values

    def get(self):
        return iter(self.parcels)

    def clear(self):
        self.parcels = []


def test_waiting_rows_take_one_entry_and_one_timer_however_many_hours_they_span():
    handle, hour = _Handle(), 3_600_000_000
    waiting = Waiting(handle)
    waiting.add([[i * hour, i, "x"] for i in range(500, 0, -1)], hour)
    assert len(handle.parcels) == 1 and handle.timers == [2 * hour // 1000]
    waiting.add([[3 * hour, 3, "x"]], hour)  # a copy
    assert [row[1] for row in waiting.due(4 * hour)] == [2, 3, 4]
    assert len(handle.parcels) == 1 and handle.timers[-1] == 5 * hour // 1000
    assert len(waiting.due(900 * hour)) == 496 and not handle.parcels and not waiting.due(900 * hour)


def test_attempts_share_a_bounded_number_of_keys(spark):
    lookup = spark.range(300).selectExpr("'s1' store_id", "'SC-' || id norm", "'c' || id code_id", "false spent", "0L expires_us")
    attempts = spark.range(600).selectExpr(
        "'s1' store_id", "id attempt_id", "'d' device_id", "'SC-' || id raw_code", "true consent", "timestamp '2024-03-01' attempted_at")
    assert redemptions.keyed_attempts(attempts, lookup, buckets=4).select("bucket").distinct().count() == 4


RAW_SCHEMA = (
    "upload_id string, patient_id string, record_type string, source_name string, unit string, "
    "start_date string, end_date string, value string, export_date string"
)
STEPS = "HKQuantityTypeIdentifierStepCount"


def _steps(upload, day, hour, value, patient="p1"):
    start = f"2024-03-{day:02d} {hour:02d}:00:00 +0000"
    end = f"2024-03-{day:02d} {hour:02d}:30:00 +0000"
    return (upload, patient, STEPS, "Phone", "count", start, end, str(value), "2024-03-30 00:00:00 +0000")


def _arrive(spark, folder, number, rows, schema):
    """One more file for a stream that reads ``folder``, as if it had just come in."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/arrival={number}")
    return f"{folder}/*"


def _daily(rows):
    columns = ["patient_id", "metric", "day", "n", "total", "mean_value", "min_value", "max_value", "value"]
    return sorted(map(tuple, rows.select(*columns).collect()))


def test_days_are_revised_by_whatever_arrives(spark, tmp_path):
    """After each arrival the daily table equals the summary of all rows so far, also across restarts."""
    moved = ("u0", "p1", STEPS, "Phone", "count", "2024-03-02 01:00:00 +0900", "2024-03-02 01:30:00 +0900", "9", "2024-03-30 00:00:00 +0000")
    here = ("u5", "p1", STEPS, "Phone", "count", "2024-03-01 16:00:00 +0000", "2024-03-01 16:30:00 +0000", "9", "2024-03-30 00:00:00 +0000")
    arrivals = [
        [_steps("u1", 1, 10, 100), _steps("u1", 1, 12, 50), _steps("u1", 2, 9, 10), here],
        [_steps("u2", 28, 10, 5), _steps("u2", 1, 12, 50)],  # much later, and a sample that is known
        [_steps("u3", 1, 20, 7), _steps("u3", 1, 20, 7)],  # late, and twice
        [moved],  # a known sample under a lower upload, whose offset puts it on another day
        [_steps("u1", 1, 10, 100)],  # nothing new
        [(*_steps("u4", 5, 1, "--")[:8], None), (*_steps("u4", 5, 2, 4)[:3], None, *_steps("u4", 5, 2, 4)[4:])],
    ]
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "daily", "checkpoint"))
    so_far = []
    for number, rows in enumerate(arrivals):
        glob = _arrive(spark, source, number, rows, RAW_SCHEMA)
        days.keep_daily_table(read_stream(spark, glob), table, checkpoint, buckets=4, available_now=True).awaitTermination()
        so_far += rows
        expected = G.daily_summary(I.ingest(spark.createDataFrame(so_far, RAW_SCHEMA)))
        assert _daily(days.read_daily_table(spark, table)) == _daily(expected)


class _Days(dict):
    """Stands in for the state of a group of days and counts its writes."""

    writes = 0

    def getMapState(self, name, key, value):
        return self

    def exists(self):
        return bool(self)

    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value
        self.writes += 1


def test_a_day_in_many_pieces_is_written_once():
    state, processor = _Days(), days.DaySamples()
    processor.init(state)
    pieces = [pd.DataFrame([("p1", 1, "steps", "Phone", i, i + 1, 2.0, "u1", 1)], columns=["patient_id", "utc_day", *days.SAMPLE]) for i in range(20)]
    for known, writes in ((pieces[:15], 1), (pieces, 2), (pieces, 2)):
        found = list(processor.handleInputRows((0,), iter(known), None))
        assert state.writes == writes
    assert not found and len(json.loads(state["p1", 1][0])) == 20


def test_changed_rows_win_and_merge(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch_id in range(7):
        rows = [(batch_id % 3, batch_id, None), (10 + batch_id, batch_id, "x")]
        for _ in range(1 + batch_id % 2):  # a repeated micro-batch replaces itself
            changes.write_changes(spark.createDataFrame(rows, "k int, v int, w string"), path, ["k"], batch_id, merge_every=3)
    (tmp_path / "table/changes/__batch=7").mkdir()  # a micro-batch that isn't complete
    assert changes.committed(spark, f"{path}/base") == [2, 5]
    found = {r.k: (r.v, r.w) for r in changes.read_changes(spark, path, ["k"]).collect()}
    assert found == {0: (6, None), 1: (4, None), 2: (5, None)} | {10 + i: (i, "x") for i in range(7)}


def test_upload_status_upserts_latest_status(spark, tmp_path):
    schema = "upload_id string, patient_id string, seq long, event_at timestamp, status string"
    batches = [
        [("u1", "p1", 1, _at(0), "received"), ("u2", "p2", 2, None, "received")],
        [("u1", "p1", 3, _at(2), "processed"), ("u1", "p1", 1, _at(0), "received")],
        [("u2", "p2", 4, _at(5), "failed"), ("u1", "p1", 5, _at(1), "partial")],
    ]
    glob = _write_arrivals(spark, str(tmp_path / "in"), batches, schema)
    table = str(tmp_path / "status")
    q = uploads.keep_status_table(read_stream(spark, glob), table, str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    got = {r.upload_id: (r.status, r.n_events, r.first_event_at)
           for r in uploads.read_status_table(spark, table).collect()}
    assert got == {"u1": ("partial", 3, _at(0)), "u2": ("failed", 2, _at(5))}
