"""Health export ingestion and per-patient signals on small made-up exports."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.operators import ingest as I
from vitalspark.operators import signals as G
from vitalspark.plans import health

RAW_SCHEMA = (
    "upload_id string, patient_id string, record_type string, source_name string, unit string, "
    "start_date string, end_date string, value string, export_date string"
)
HRV = "HKQuantityTypeIdentifierHeartRateVariabilitySDNN"
STEPS = "HKQuantityTypeIdentifierStepCount"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
EXPORTED = "2024-03-20 08:00:00 +0000"


def _records(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_classification_and_dedup(spark):
    # made-up export rows, including malformed ones
    rows = [
        ("u2", "p1", HRV, "Watch", "ms", "2024-03-01 23:30:00 -0800", "2024-03-01 23:31:00 -0800", "40", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-03-01 23:30:00 -0800", "2024-03-01 23:31:00 -0800", "40", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-03-02 23:30:00 -0800", "2024-03-02 23:31:00 -0800", "4e1", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-02-30 10:00:00 +0000", "2024-02-30 10:01:00 +0000", "40", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-03-03 10:00:00 +0000", "2024-03-03 09:00:00 +0000", "40", EXPORTED),
        ("u1", "p1", "HKQuantityTypeIdentifierBodyMass", "Scale", "kg", "2024-03-03 10:00:00 +0000",
         "2024-03-03 10:00:00 +0000", "70", EXPORTED),
        ("u1", "p1", SLEEP, "Watch", None, "2024-03-03 23:00:00 +0100", "2024-03-04 06:00:00 +0100",
         "HKCategoryValueSleepAnalysisAsleepCore", EXPORTED),
        ("u1", "p1", SLEEP, "Watch", None, "2024-03-03 23:00:00 +0100", "2024-03-04 06:00:00 +0100",
         "HKCategoryValueSleepAnalysisDozing", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-02-30 25:61:00", "2024-03-03 10:00:00 +0000", "40", EXPORTED),
        ("u1", "p1", HRV, "Watch", "ms", "2024-03-03T10:00:00", None, "40", EXPORTED),
    ]
    classified = I.classify_records(_records(spark, rows))
    statuses = sorted(r.status for r in classified.collect())
    assert statuses == sorted(["valid", "valid", "bad_value", "bad_date", "bad_order", "skipped", "valid",
                               "bad_value", "bad_date", "bad_date"])
    # every column of every row, malformed ones included, evaluates without error
    assert all(r.utc_offset_min is None for r in classified.collect() if r.status == "bad_date" and
               r.start_date is not None and not r.start_date.endswith("+0000"))
    samples = I.ingest_classified(classified).collect()
    assert len(samples) == 2
    hrv = [s for s in samples if s.metric == "hrv"][0]
    assert hrv.upload_id == "u1" and hrv.utc_offset_min == -480
    day = I.with_local_day(I.ingest_classified(classified)).filter("metric = 'hrv'").first().day
    assert day == date(2024, 3, 1)


def _daily(spark, values, metric="hrv", patient="p1", start=date(2024, 1, 1)):
    rows = [(patient, metric, start + timedelta(days=i), float(v)) for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "patient_id string, metric string, day date, value double")


def test_daily_summary_value_is_sum_for_steps_and_mean_otherwise(spark):
    s = spark.createDataFrame([
        ("p1", "u1", "w", "steps", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11), 0, 100.0, None),
        ("p1", "u1", "w", "steps", datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13), 0, 300.0, None),
        ("p1", "u1", "w", "hrv", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10), 0, 30.0, None),
        ("p1", "u1", "w", "hrv", datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 12), 0, 50.0, None),
    ], "patient_id string, upload_id string, source string, metric string, start_at timestamp, "
       "end_at timestamp, utc_offset_min int, value double, category string")
    got = {r.metric: (r.n, r.total, r.value) for r in G.daily_summary(s).collect()}
    assert got == {"steps": (2, 400.0, 400.0), "hrv": (2, 80.0, 40.0)}


def test_baseline_needs_five_days_and_excludes_the_day(spark):
    daily = _daily(spark, [10, 20, None, 30, 40, 50, 60])
    got = {r.day: r.baseline for r in G.with_baseline(daily.drop("metric")).collect()}
    assert got[date(2024, 1, 6)] is None
    assert got[date(2024, 1, 7)] == pytest.approx(30.0)


def test_hrv_rolling_uses_calendar_days(spark):
    daily = _daily(spark, [10, None, None, None, None, None, None, 40])
    got = {r.day: (r.hrv_7d, r.days_observed) for r in G.hrv_rolling(daily).collect()}
    assert got[date(2024, 1, 8)] == (40.0, 1)


def test_sleep_consistency_matches_circular_formula(spark):
    mids = [datetime(2024, 1, d, 3, 0) + timedelta(minutes=m) for d, m in
            zip(range(1, 6), [0, 40, -30, 90, 10])]
    nights = spark.createDataFrame(
        [("p1", m.date(), m, 0) for m in mids], "patient_id string, night date, midpoint timestamp, utc_offset_min int"
    )
    got = {r.night: r.spread_min for r in G.sleep_consistency(nights).collect()}
    ang = np.array([(m.hour * 60 + m.minute) * 2 * math.pi / 1440 for m in mids])
    r = min(1.0, math.hypot(np.sin(ang).mean(), np.cos(ang).mean()))
    assert got[date(2024, 1, 5)] == pytest.approx(1440 / (2 * math.pi) * math.sqrt(-2 * math.log(r)))
    assert got[date(2024, 1, 2)] is None


def test_sleep_nights_merge_touching_intervals(spark):
    s = spark.createDataFrame([
        ("p1", datetime(2024, 1, 1, 22), datetime(2024, 1, 2, 1), 0, "asleep"),
        ("p1", datetime(2024, 1, 2, 1), datetime(2024, 1, 2, 3), 0, "asleep"),
        ("p1", datetime(2024, 1, 2, 2), datetime(2024, 1, 2, 6), 0, "asleep"),
        ("p1", datetime(2024, 1, 2, 7), datetime(2024, 1, 2, 7, 30), 0, "awake"),
    ], "patient_id string, start_at timestamp, end_at timestamp, utc_offset_min int, category string")
    s = s.withColumn("metric", F.lit("sleep"))
    nights = G.sleep_nights(s).collect()
    assert len(nights) == 1
    n = nights[0]
    assert (n.night, n.onset, n.wake, n.minutes_asleep) == (
        date(2024, 1, 2), datetime(2024, 1, 1, 22), datetime(2024, 1, 2, 6), 480.0)


def test_alerts_fire_strictly_beyond_the_ratio(spark):
    daily = _daily(spark, [50, 50, 50, 50, 50, 40, 30]).withColumn("n", F.lit(1))
    nights = spark.createDataFrame([], "patient_id string, night date, minutes_asleep double")
    rules = spark.createDataFrame([("r1", "hrv", "below", 0.8)], "rule_id string, metric string, direction string, ratio double")
    got = sorted((r.day, round(r.ratio_observed, 6)) for r in G.alerts(daily, nights, rules).collect())
    # day 6: 40 / mean(days 1-5) = 0.8 is not strictly below; day 7: 30 / mean(days 1-6) is
    assert got == [(date(2024, 1, 7), round(30 / (290 / 6), 6))]


def _retry_lag_brute_force(events):
    ends = {}
    for upload, patient, seq, status, at in events:
        e = ends.setdefault(upload, {"seqs": []})
        e["seqs"].append((seq, patient, status, at))
    finals = {}
    for upload, e in ends.items():
        seq, patient, status, at = max(e["seqs"], key=lambda x: x[0])
        times = [x[3] for x in e["seqs"] if x[3] is not None]
        finals[upload] = (patient, status, at, min(times) if times else None)
    out = {}
    for upload, (patient, status, at, _) in finals.items():
        if status != "failed" or at is None:
            continue
        later = sorted(
            (first, u) for u, (p, st, _, first) in finals.items()
            if p == patient and st == "processed" and first is not None and first >= at
        )
        if later:
            first, u = later[0]
            out[upload] = (patient, at, u, first, round((first - at).total_seconds() / 3600, 6))
        else:
            out[upload] = (patient, at, None, None, None)
    return out


def _retry_lag_rows(df):
    return {r.upload_id: (r.patient_id, r.failed_at, r.next_upload_id, r.next_received_at,
                          None if r.lag_hours is None else round(r.lag_hours, 6)) for r in df.collect()}


def test_upload_retry_lag_against_brute_force(spark, data_root):
    from vitalspark.operators import uploads as U
    from vitalspark.sources.tables import read_unique

    t = datetime(2024, 3, 1, 9, 0)
    h = timedelta(hours=1)
    # Made-up upload logs: a failure answered at the same instant, two successes
    # first seen together, a failure with no later success, a null time, and a
    # failure that was later processed (not failed in the end).
    events = [
        ("u1", "p1", 1, "received", t), ("u1", "p1", 2, "failed", t + h),
        ("u2", "p1", 3, "received", t + h), ("u2", "p1", 4, "processed", t + 2 * h),
        ("u3", "p1", 5, "received", t + 5 * h), ("u3", "p1", 6, "failed", t + 6 * h),
        ("u5", "p1", 7, "received", t + 9 * h), ("u5", "p1", 8, "processed", t + 9 * h),
        ("u4", "p1", 9, "received", t + 9 * h), ("u4", "p1", 10, "processed", t + 10 * h),
        ("u6", "p2", 11, "received", t), ("u6", "p2", 12, "failed", t + 30 * 24 * h),
        ("u7", "p2", 13, "received", None), ("u7", "p2", 14, "failed", None),
        ("u8", "p2", 15, "failed", t), ("u8", "p2", 16, "processed", t + h),
        ("u9", "p2", 17, "received", t - 3 * 24 * h), ("u9", "p2", 18, "processed", t - 2 * 24 * h),
    ]
    df = spark.createDataFrame(events, "upload_id string, patient_id string, seq long, status string, event_at timestamp")
    got = _retry_lag_rows(U.retry_lag(df))
    assert got == _retry_lag_brute_force(events)
    assert got["u1"][2] == "u2" and got["u3"][2] == "u4" and got["u6"][2] is None and "u7" not in got

    for name in ("sf0.01", "odd"):
        real = read_unique(spark, f"{data_root}/{name}", "upload_events")
        rows = [(r.upload_id, r.patient_id, r.seq, r.status, r.event_at)
                for r in real.select("upload_id", "patient_id", "seq", "status", "event_at").collect()]
        assert _retry_lag_rows(U.retry_lag(real)) == _retry_lag_brute_force(rows)


def test_sleep_merges_across_any_number_of_days(spark):
    """Against one pass over each patient's intervals in order, some of them days long."""
    rng = np.random.default_rng(5)
    rows = []
    for patient in range(6):
        at = datetime(2024, 2, 27)
        for i in range(60):
            at += timedelta(minutes=int(rng.integers(0, 600)))
            length = int(rng.choice([0, 30, 120, 400, 4000], p=[0.1, 0.3, 0.3, 0.25, 0.05]))
            rows.append((f"p{patient}", "sleep", "asleep", at, at + timedelta(minutes=length), int(rng.choice([0, 60]))))
            if i % 9 == 0:  # touches the one before
                rows.append((f"p{patient}", "sleep", "asleep", at + timedelta(minutes=length), at + timedelta(minutes=length + 10), 0))
    expected, last = [], None
    for patient, _, _, start, end, offset in sorted(rows, key=lambda r: (r[0], r[3], r[4], r[5])):
        if last and last[0] == patient and start <= last[2]:
            last[2] = max(last[2], end)
        else:
            last = [patient, start, end, offset]
            expected.append(last)
    samples = spark.createDataFrame(rows, "patient_id string, metric string, category string, start_at timestamp, end_at timestamp, utc_offset_min int")
    found = G.merged_sleep(samples).select("patient_id", "start_at", "end_at", "utc_offset_min").collect()
    assert sorted(map(list, found)) == expected


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def _one_record(spark):
    return spark.range(3).selectExpr(
        "'u1' upload_id", "'p' || id patient_id", "'HKQuantityTypeIdentifierStepCount' record_type", "'Phone' source_name", "'count' unit",
        "'2024-03-01 10:00:00 +0000' start_date", "'2024-03-01 10:30:00 +0000' end_date", "'5' value", "'2024-03-30 00:00:00 +0000' export_date")


def test_records_are_not_sorted_before_the_shuffle(spark):
    """Sorting a split before it is dealt out would hold all of it in memory."""
    assert "Sort" not in _plan(I.ingest(_one_record(spark))).rsplit("Exchange", 1)[1]


def test_merging_a_batch_shuffles_samples_once(spark, tmp_path):
    path = str(tmp_path / "samples")
    I.ingest(_one_record(spark)).write.parquet(path)
    merged = health.merge_samples(spark.read.parquet(path), _one_record(spark))
    assert _plan(merged).count("Exchange") == 1
    assert merged.count() == 3


def _tables(spark, folder):
    """Made-up exports of six patients: an old upload, and one after the cutoff that repeats a day and adds another."""
    rows = [
        (upload, f"p{p}", STEPS, "Phone", "count", f"2024-03-{day} 10:00:00 +0000", f"2024-03-{day} 10:30:00 +0000", str(day + p), EXPORTED)
        for p in range(6) for upload, days in ((f"a{p}", (10, 11)), (f"b{p}", (11, 12))) for day in days
    ]
    _records(spark, rows).write.parquet(f"{folder}/health_records.parquet")
    events = [(f"{u}{p}", f"p{p}", 2 * p + i, datetime(2024, month, 2), "received")
              for p in range(6) for i, (u, month) in enumerate((("a", 3), ("b", 4)))]
    spark.createDataFrame(events, "upload_id string, patient_id string, seq bigint, event_at timestamp, status string").write.parquet(f"{folder}/upload_events.parquet")
    return folder


def test_incremental_summary_matches_records_with_uploads_once(spark, tmp_path):
    """Each further read of the raw records would shuffle all of them again."""
    folder = _tables(spark, str(tmp_path))
    refreshed = health.daily_summary_incremental(spark, folder)
    assert not [f for f in refreshed.inputFiles() if "health_records" in f]
    expected = {(f"p{p}", "steps", date(2024, 3, day), 1, float(day + p)) for p in range(6) for day in (10, 11, 12)}
    found = [tuple(r) for r in refreshed.select("patient_id", "metric", "day", "n", "value").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_more_records_make_more_tasks(spark, tmp_path, monkeypatch):
    """A task sorts its samples, so its memory must not follow the size of the table."""
    folder = _tables(spark, str(tmp_path))
    assert health.sample_tasks(spark, folder) is None
    monkeypatch.setattr(health, "RECORDS_PER_TASK", 1)
    assert health.samples(spark, folder).rdd.getNumPartitions() == 24
    assert health.samples(spark, folder).count() == 18
