"""Jobs that bring a patient's data together, against plain walks over the tables and the jobs they build on."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from vitalspark.operators import signals as G
from vitalspark.operators import uploads as U
from vitalspark.plans import care, clinic, health, sessions
from vitalspark.sources import sinks
from vitalspark.sources.tables import read_table, read_unique


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9))


def test_activity_rhythm(spark, folder):
    hours = defaultdict(float)
    for r in health.samples(spark, folder, ("steps",)).collect():
        local = r.start_at + timedelta(minutes=r.utc_offset_min)
        hours[r.patient_id, local.date(), local.hour] += r.value
    days = defaultdict(set)
    for patient, day, _ in hours:
        days[patient, day.replace(day=1)].add(day)
    expected = {}
    for (patient, month), seen in days.items():
        if len(seen) < 7:
            continue
        x = {(d, h): hours.get((patient, d, h), 0.0) for d in sorted(seen) for h in range(24)}
        values = np.array(list(x.values()))
        profile = values.reshape(-1, 24).mean(axis=0)
        steps = []
        for (d, h), v in x.items():
            after = (d, h + 1) if h < 23 else (d + timedelta(days=1), 0)
            if after in x:
                steps.append((x[after] - v) ** 2)
        mean, variance = values.mean(), values.var()
        m10 = max(np.mean([profile[(s + k) % 24] for k in range(10)]) for s in range(24))
        l5 = min(np.mean([profile[(s + k) % 24] for k in range(5)]) for s in range(24))
        expected[patient, month] = (
            len(seen), ((profile - mean) ** 2).mean() / variance if variance else None,
            np.mean(steps) / variance if variance else None, m10, l5, (m10 - l5) / (m10 + l5) if m10 + l5 else None,
        )
    got = {r[:2]: r[2:] for r in _rows(health.activity_rhythm(spark, folder))}
    assert got.keys() == expected.keys() and got
    for key, row in got.items():
        assert all(_same(a, b) for a, b in zip(row, expected[key], strict=True)), key


def test_misfiled_uploads(spark):
    # Made-up samples: two of p1's also lie under p2, one of them without a source; p1 repeats an export.
    t = datetime(2024, 3, 1, 8)
    rows = [
        ("u1", "p1", "steps", "Watch", t, t, 10.0, None), ("u1", "p1", "steps", None, t, t, 11.0, None),
        ("u1", "p1", "steps", "Watch", t, t, 12.0, None), ("u1", "p1", "steps", "Watch", t, t, 12.0, None),
        ("u2", "p1", "steps", "Watch", t, t, 10.0, None), ("u3", "p2", "steps", "Watch", t, t, 10.0, None),
        ("u3", "p2", "steps", None, t, t, 11.0, None), ("u4", "p3", "sleep", "Watch", t, t, None, "asleep"),
        ("u5", "P3", "sleep", "Watch", t, t, None, "in_bed"),
    ]
    valid = spark.createDataFrame(
        rows, "upload_id string, patient_id string, metric string, source string, start_at timestamp, "
              "end_at timestamp, value double, category string"
    )
    assert sorted(_rows(U.misfiled(valid))) == [
        ("u1", "p1", "p2", 3, 2), ("u2", "p1", "p2", 1, 1), ("u3", "p2", "p1", 2, 2),
    ]
    assert _rows(U.misfiled(valid.limit(0))) == []


def test_misfiled_uploads_read_records_once(spark):
    """Zeros of either sign are equal, and null patients never match."""
    t = datetime(2024, 3, 1, 8)
    rows = [
        ("u1", "p1", "steps", "Watch", t, t, 0.0, None), ("u2", "p2", "steps", "Watch", t, t, -0.0, None),
        ("u3", None, "steps", "Watch", t, t, 0.0, None), ("u4", None, "steps", "Watch", t, t, 7.0, None),
        ("u5", "p1", "steps", "Watch", t, t, 7.0, None), ("u1", "p1", "steps", None, t, t, 5.0, None),
        ("u2", "p2", "steps", "Watch", t, None, 5.0, None),
    ]
    valid = spark.createDataFrame(
        rows, "upload_id string, patient_id string, metric string, source string, start_at timestamp, "
              "end_at timestamp, value double, category string"
    )
    found = U.misfiled(valid)
    assert sorted(_rows(found)) == [("u1", "p1", "p2", 2, 1), ("u2", "p2", "p1", 2, 1)]
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()


def _alerts(df):
    return {(r.patient_id, r.day, r.rule_id): (r.value, r.baseline) for r in df.collect()}


def test_alert_revisions_lead_to_the_alerts_of_all_uploads(spark, folder, tmp_path):
    old, new = health.split_uploads(spark, folder)
    rules = read_table(spark, folder, "alert_rules")
    existing, samples = health.I.ingest(old), str(tmp_path / "samples")
    before = G.alerts(G.daily_summary(existing), G.sleep_nights(existing), rules)
    changes = health.alerts_revised(spark, folder)
    kinds = {r.change for r in changes.collect()}
    assert "raised" in kinds and kinds <= {"raised", "withdrawn", "revised"}
    after, wanted = _alerts(G.apply_alert_changes(before, changes)), _alerts(health.alerts(spark, folder))
    assert after.keys() == wanted.keys()
    assert all(_same(a, b) for key in after for a, b in zip(after[key], wanted[key], strict=True))

    root, log = str(tmp_path / "alerts"), str(tmp_path / "revised")
    sinks.write_snapshot(before.select(*G.ALERT_KEY, "value", "baseline"), root)
    health.write_samples(spark, old.unionByName(new), samples)
    written = health.update_alerts(spark, new, samples, rules, root, log)
    assert written.count() == changes.count()
    assert _alerts(sinks.read_snapshot(spark, root)).keys() == wanted.keys()
    assert health.update_alerts(spark, new, samples, rules, root, log) is None


def test_alert_changes_of_each_kind(spark):
    schema = "patient_id string, day date, rule_id string, value double, baseline double"
    day = date(2024, 3, 1)
    before = spark.createDataFrame([("a", day, "r", 1.0, 2.0), ("b", day, "r", 1.0, 2.0), ("c", day, "r", 1.0, 2.0)], schema)
    after = spark.createDataFrame(
        [("a", day, "r", 1.0, 2.0 + 1e-12), ("b", day, "r", 1.0, 2.1), ("d", day, "r", 3.0, 4.0)], schema
    )
    assert sorted(_rows(G.alert_changes(before, after))) == [
        ("b", day, "r", "revised", 1.0, 2.0, 1.0, 2.1), ("c", day, "r", "withdrawn", 1.0, 2.0, None, None),
        ("d", day, "r", "raised", None, None, 3.0, 4.0),
    ]


def test_follow_up_worklist(spark, folder):
    end = datetime(2024, 4, 16)
    roster = {r.patient_id: r for r in read_table(spark, folder, "patient_roster").collect() if r.enrolled_at < end}
    last = {}
    for e in read_unique(spark, folder, "upload_events").collect():
        if e.event_at and e.event_at < end and e.seq > last.get(e.patient_id, (-1, ""))[0]:
            last[e.patient_id] = (e.seq, e.status)
    alerted = {r.patient_id for r in health.alerts(spark, folder).collect() if date(2024, 4, 9) <= r.day <= date(2024, 4, 15)}
    silent = {r.patient_id for r in clinic.patient_silence(spark, folder, "2024-04-15").collect()}
    without = {r.patient_id for r in clinic.roster_invite_gaps(spark, folder, "2024-04-16 00:00:00").collect()}
    expected = {
        (r.store_id, p, r.display_label, p in alerted, p in silent, last.get(p, (0, ""))[1] == "failed", p in without)
        for p, r in roster.items()
    }
    got = _rows(care.follow_up_worklist(spark, folder))
    assert sorted(got, key=str) == sorted((r for r in expected if any(r[3:])), key=str)


def test_patient_dashboard(spark, folder):
    first, last, end = date(2024, 3, 25), date(2024, 3, 31), datetime(2024, 4, 1)

    def latest(df, day, value):
        found = {}
        for r in df.collect():
            if first <= r[day] <= last and r[day] > found.get(r.patient_id, (date.min, None))[0]:
                found[r.patient_id] = (r[day], r[value])
        return {p: v for p, (_, v) in found.items()}

    hrv = latest(health.hrv_rolling(spark, folder), "day", "hrv_7d")
    spread = latest(health.sleep_consistency(spark, folder), "night", "spread_min")
    band = latest(health.recovery_view(spark, folder), "day", "band")
    trend = {r.patient_id: r for r in health.weekly_trend(spark, folder).filter("metric = 'hrv'").collect() if r.week_start == first}
    uploads, status = defaultdict(set), {}
    for e in read_unique(spark, folder, "upload_events").orderBy("seq").collect():
        if e.event_at and e.event_at < end:
            uploads[e.patient_id].add(e.upload_id)
            status[e.patient_id] = e.status
    gated = {(r.store_id, r.device_id): r.patient_label for r in sessions.sessions_gate(spark, folder).collect()}
    got = care.patient_dashboard(spark, folder).collect()
    assert {(r.store_id, r.device_id): r.patient_label for r in got} == gated and len(got) == len(gated)
    for r in got:
        p = r.patient_id
        assert (r.uploads, r.last_upload_status, r.recovery_band) == (len(uploads.get(p, ())), status.get(p), band.get(p))
        assert _same(r.hrv_7d, hrv.get(p)) and _same(r.sleep_spread_min, spread.get(p))
        assert _same(r.hrv_change, trend[p].change if p in trend else None)
        assert _same(r.hrv_pct_change, trend[p].pct_change if p in trend else None)


def test_patient_timeline(spark, folder):
    expected = {(r.patient_id, r.enrolled_at, "enrolled", r.store_id) for r in read_table(spark, folder, "patient_roster").collect()}
    for c in read_table(spark, folder, "code_ledger").filter("patient_id IS NOT NULL").collect():
        expected |= {(c.patient_id, c.created_at, "code_issued", c.id), (c.patient_id, c.redeemed_at, "code_redeemed", c.id)}
    expected |= {(e.patient_id, e.event_at, f"upload_{e.status}", e.upload_id) for e in read_table(spark, folder, "upload_events").collect()}
    expected |= {(a.patient_id, datetime(a.day.year, a.day.month, a.day.day), "alert", a.rule_id) for a in health.alerts(spark, folder).collect()}
    got = _rows(care.patient_timeline(spark, folder))
    assert len(got) == len(set(got)) and set(got) == {e for e in expected if e[1] is not None}


def _metric_days(spark, folder):
    roster = {r.patient_id: r.store_id for r in read_table(spark, folder, "patient_roster").collect()}
    numeric = [(r.patient_id, r.metric, r.day, r.value) for r in health.daily_summary(spark, folder).collect()]
    slept = [(r.patient_id, "sleep", r.night, r.minutes_asleep) for r in health.sleep_nights(spark, folder).collect()]
    return roster, [r for r in numeric + slept if r[0] in roster]


def test_reporting_retention(spark, folder):
    roster, values = _metric_days(spark, folder)
    weeks = defaultdict(set)
    for patient, _, day, _ in values:
        weeks[patient].add(day - timedelta(days=day.weekday()))
    groups = defaultdict(list)
    for patient, seen in weeks.items():
        groups[roster[patient], min(seen)].append(seen)
    end = max(max(seen) for seen in weeks.values())
    expected = []
    for (store, first), members in groups.items():
        for n in range((end - first).days // 7 + 1):
            reporting = sum(first + timedelta(weeks=n) in seen for seen in members)
            expected.append((store, first, n, len(members), reporting, reporting / len(members)))
    assert sorted(_rows(care.reporting_retention(spark, folder))) == sorted(expected)


def test_research_extract_hides_patients_and_keeps_their_numbers(spark, folder, tmp_path):
    _, values = _metric_days(spark, folder)
    first = pd.DataFrame(values, columns=["patient", "metric", "day", "value"]).groupby("patient")["day"].min()
    keys_path = str(tmp_path / "keys")
    extract = care.research_extract(spark, folder, keys_path)
    assert extract.columns == ["study_id", "metric", "study_day", "value"]
    keys = {r.study_id: r.patient_id for r in spark.read.parquet(keys_path).collect()}
    assert len(set(keys.values())) == len(keys)
    got = {(keys[r.study_id], r.metric, r.study_day): r.value for r in extract.collect()}
    expected = {(p, m, (d - first[p]).days): v for p, m, d, v in values}
    assert got.keys() == expected.keys() and all(_same(got[k], expected[k]) for k in got)
    care.research_extract(spark, folder, keys_path)
    assert {r.study_id: r.patient_id for r in spark.read.parquet(keys_path).collect()} == keys
