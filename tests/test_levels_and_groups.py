"""Steps counted once, level shifts, shared devices, visit briefings and observations, against brute force."""

import json
import math
import os
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from vitalspark.operators import signals as G
from vitalspark.operators.codes import REDEEMED
from vitalspark.operators.devices import shared_device_groups
from vitalspark.operators.pace import steps_counted_once
from vitalspark.operators.shifts import PENALTY, SHORTEST, cuts, cuts_of
from vitalspark.plans import access, care, health
from vitalspark.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _plain_steps(rows):
    """Steps of one day by looking at every stretch between two neighbouring times."""
    times = sorted({t for _, a, b, _ in rows for t in (a, b)})
    total = sum(v for _, a, b, v in rows if a == b)
    for a, b in zip(times, times[1:]):
        paces = defaultdict(float)
        for source, start, end, value in rows:
            if start <= a and end >= b and end > start:
                paces[source] += value / (end - start).total_seconds()
        total += max(paces.values(), default=0) * (b - a).total_seconds()
    return total


def _check_steps(samples):
    days = defaultdict(list)
    for r in samples.collect():
        if r.metric == "steps" and r.value >= 0:
            days[r.patient_id, (r.start_at + timedelta(minutes=r.utc_offset_min)).date()].append((r.source, r.start_at, r.end_at, r.value))
    got = {(r.patient_id, r.day): r for r in steps_counted_once(samples).collect()}
    assert got.keys() == days.keys() and got
    for key, rows in days.items():
        assert got[key].steps == pytest.approx(_plain_steps(rows), rel=1e-9), key
        assert got[key].all_steps == pytest.approx(sum(r[3] for r in rows), rel=1e-9)
        assert got[key].sources == len({r[0] for r in rows})
    return got


def test_steps_counted_once(spark, folder):
    _check_steps(health.samples(spark, folder, ("steps",)))


def test_steps_of_overlapping_sources(spark):
    # Made-up samples: phone and watch at once, one without a source, some without a length.
    noon, rng = datetime(2024, 3, 1, 10), random.Random(3)
    rows = [("p0", "steps", "iPhone", noon, noon + timedelta(minutes=10), 0, 600.0),
            ("p0", "steps", "Watch", noon + timedelta(minutes=5), noon + timedelta(minutes=10), 0, 500.0)]
    for i in range(400):
        start = noon + timedelta(minutes=rng.randrange(300))
        rows.append((f"p{1 + i % 3}", "steps", rng.choice(["iPhone", "Watch", None, "", "Ring"]), start,
                     start + timedelta(minutes=rng.choice([0, 1, 5, 60])), 60, float(rng.randrange(-5, 900))))
    samples = spark.createDataFrame(
        rows, "patient_id string, metric string, source string, start_at timestamp, end_at timestamp, utc_offset_min int, value double")
    got = _check_steps(samples)
    assert got["p0", date(2024, 3, 1)].steps == pytest.approx(800)
    assert steps_counted_once(samples.limit(0)).count() == 0


def _cost(x, begins):
    n, noise = len(x), np.mean(np.diff(x) ** 2) / 2
    ends = [*begins[1:], n]
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + PENALTY * math.log(n) * noise for a, b in zip(begins, ends))


def _divisions(n, start=0):
    yield [start]
    for cut in range(start + SHORTEST, n - SHORTEST + 1):
        for rest in _divisions(n, cut):
            yield [start, *rest]


def test_cuts_are_the_best_of_all_divisions():
    rng = np.random.default_rng(5)
    several = 0
    for n in (1, 13, 14, 20, 27, 33):
        for level in (0, 2, 6):
            x = rng.normal(50, 1, n) + level * (np.arange(n) >= n // 2) - level * (np.arange(n) >= 3 * n // 4)
            got = cuts(x)
            several += len(got) > 1
            if n >= 2 * SHORTEST:
                assert _cost(x, got) == pytest.approx(min(_cost(x, d) for d in _divisions(n)), rel=1e-9)
            assert cuts(x * 1e-200) == got == cuts(x * 1e200)
    assert several > 3
    assert cuts(np.full(40, 0.1)) == [0] == cuts(np.zeros(40))


def test_series_are_cut_together_as_alone():
    rng = np.random.default_rng(8)
    series = [rng.normal(50, 1, n) + 6 * (np.arange(n) >= n // 2) for n in rng.integers(0, 60, 150)]
    together = cuts_of(series)
    assert together == [cuts(x) for x in series]
    assert sum(len(begins) > 1 for begins in together) > 50


def test_signal_shifts(spark, folder):
    series = defaultdict(list)
    for r in G.metric_values(health.daily(spark, folder), health.nights(spark, folder)).collect():
        series[r.patient_id, r.metric].append((r.day, r.value))
    got = defaultdict(list)
    for r in health.signal_shifts(spark, folder).collect():
        got[r.patient_id, r.metric].append(r)
    assert got.keys() == series.keys() and got
    for key, rows in got.items():
        values, at, before = sorted(series[key]), 0, None
        for k, r in enumerate(sorted(rows, key=lambda r: r.segment), 1):
            run = values[at:at + r.days]
            assert (r.segment, r.first_day, r.last_day, r.previous_mean) == (k, run[0][0], run[-1][0], before)
            assert r.mean_value == pytest.approx(np.mean([v for _, v in run]))
            at, before = at + r.days, r.mean_value
        assert at == len(values)


def _check_groups(opened, got):
    around = defaultdict(set)
    for device, patient in opened:
        around["d", device].add(("p", patient))
        around["p", patient].add(("d", device))
    expected, seen = set(), set()
    for node in sorted(n for n in around if n[0] == "p"):
        if node in seen:
            continue
        group, todo = {node}, [node]
        while todo:
            new = around[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        patients, devices = ([n for n in group if n[0] == kind] for kind in "pd")
        if len(patients) > 1:
            shared = sum(len(around[d]) > 1 for d in devices)
            expected |= {(p[1], min(patients)[1], len(patients), len(devices), shared) for p in patients}
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    return expected


def test_shared_device_groups(spark, folder):
    decided = access.decided_attempts(spark, folder).filter(f"outcome = '{REDEEMED}' and code_patient_id is not null")
    opened = {(r.device_id, r.code_patient_id) for r in decided.collect()}
    _check_groups(opened, care.shared_device_groups(spark, folder))


def test_long_chains_and_busy_devices_form_one_group(spark):
    # Made-up openings: a chain of 60 patients in random order, one device with 300 patients, loners.
    rng = random.Random(1)
    names = rng.sample(range(1000, 2000), 60)
    rows = [(f"chain{i}", f"p{n}") for i, pair in enumerate(zip(names, names[1:])) for n in pair]
    rows += [("lobby", f"q{i}") for i in range(300)] + [("own", "q7"), ("alone", "r1"), ("alone", "r1")]
    found = _check_groups(set(rows), shared_device_groups(spark.createDataFrame(rows, "device_id string, patient_id string")))
    assert len(found) == 360
    assert shared_device_groups(spark.createDataFrame([("d", "p")], "device_id string, patient_id string")).count() == 0


def test_visit_briefing(spark, folder):
    values, alerts = defaultdict(dict), defaultdict(int)
    daily, nights = health.daily(spark, folder), health.nights(spark, folder)
    for r in G.metric_values(daily, nights).collect():
        values[r.patient_id, r.metric][r.day] = r.value
    for r in health.alerts(spark, folder).collect():
        alerts[r.patient_id, r.metric, r.day] += 1
    visits = {r.visit_id: r for r in read_table(spark, folder, "visits").collect()}
    expected = {}
    for v in visits.values():
        if v.status == "cancelled":
            continue
        day = v.visit_at.date()
        since = max((o.visit_at.date() for o in visits.values()
                     if o.patient_id == v.patient_id and o.status == "held" and o.visit_at.date() < day), default=None)
        first = since or day - timedelta(days=28)
        for metric in ("hrv", "resting_hr", "steps", "sleep"):
            mine = values[v.patient_id, metric]
            now = [x for d, x in mine.items() if first <= d < day]
            then = [x for d, x in mine.items() if first - timedelta(days=28) <= d < first]
            expected[v.visit_id, metric] = (
                v.store_id, v.patient_id, since, len(now), np.mean(now) if now else None, np.mean(then) if then else None,
                sum(n for (p, m, d), n in alerts.items() if (p, m) == (v.patient_id, metric) and first <= d < day))
    rows = care.visit_briefing(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        want = expected[r.visit_id, r.metric]
        assert (r.store_id, r.patient_id, r.since, r.days, r.alerts) == (*want[:4], want[6])
        for a, b in ((r.mean_value, want[4]), (r.earlier_mean, want[5])):
            assert a == b or a == pytest.approx(b, rel=1e-9)


def test_visit_briefing_computes_days_and_nights_once(spark, folder):
    """Values and alerts both need them; each would sort all records again."""
    files = care.visit_briefing(spark, folder).inputFiles()
    assert files and not [f for f in files if "health_records" in f]


def test_observation_files(spark, folder, tmp_path):
    roster = {r.patient_id for r in read_table(spark, folder, "patient_roster").collect()}
    values = {(r.patient_id, r.metric, str(r.day)): r.value
              for r in G.metric_values(health.daily(spark, folder), health.nights(spark, folder)).collect() if r.patient_id in roster}
    metric_of = {"80404-7": "hrv", "40443-4": "resting_hr", "41950-7": "steps", "93832-4": "sleep"}
    lines = spark.read.text(care.publish_observations(spark, folder, str(tmp_path / "export"))).collect()
    got, ids = {}, set()
    for line in lines:
        o = json.loads(line.value)
        assert o["resourceType"] == "Observation" and o["status"] == "final" and re.fullmatch(r"[A-Za-z0-9.-]{1,64}", o["id"])
        ids.add(o["id"])
        quantity = o["valueQuantity"]
        got[o["subject"]["identifier"]["value"], metric_of[o["code"]["coding"][0]["code"]], o["effectiveDateTime"]] = quantity["value"]
    assert len(ids) == len(lines) == len(values) > 0
    assert got == pytest.approx(values, rel=1e-9)
