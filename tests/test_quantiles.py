"""Approximate reports against exact values: quantile ranks within 1%, distinct counts within 5%."""

import math
import os

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.times import hours_between, local_day, month_start
from vitalspark.plans import access, clinic, health


def _rank_ok(value, ordered, q):
    n = len(ordered)
    exact = max(1, math.ceil(q * n))
    slack = max(1, int(0.01 * n))
    window = ordered[max(0, exact - 1 - slack):min(n, exact + slack)]
    return any(math.isclose(value, v, rel_tol=1e-9, abs_tol=1e-9) for v in window)


def _groups(df, keys, value):
    out = {}
    for r in df.select(*keys, value).collect():
        out.setdefault(tuple(r[k] for k in keys), []).append(r[value])
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_hrv_quantiles_ranks(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    roster = spark.read.parquet(os.path.join(folder, "patient_roster.parquet")).select("patient_id", "store_id")
    values = (
        health.daily_summary(spark, folder).filter(F.col("metric") == "hrv").join(roster, "patient_id")
        .withColumn("month", month_start("day"))
    )
    exact = _groups(values, ["store_id", "month"], "value")
    got = clinic.hrv_quantiles_by_clinic(spark, folder).collect()
    assert {(r.store_id, r.month) for r in got} == set(exact)
    for r in got:
        ordered = exact[(r.store_id, r.month)]
        assert r.days == len(ordered)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(v, ordered, q), (r.store_id, r.month, q)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_time_to_redeem_quantile_ranks(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    ledger = access._ledger(spark, folder)
    waits = ledger.filter(F.col("redeemed_at").isNotNull() & ~F.col("revoked")).select(
        "store_id", hours_between(F.col("redeemed_at"), F.col("created_at")).alias("wait_hours")
    )
    exact = _groups(waits, ["store_id"], "wait_hours")
    got = access.time_to_redeem_quantiles(spark, folder).collect()
    assert {(r.store_id,) for r in got} == set(exact)
    for r in got:
        ordered = exact[(r.store_id,)]
        assert r.codes == len(ordered)
        assert _rank_ok(r.p50_hours, ordered, 0.5) and _rank_ok(r.p90_hours, ordered, 0.9)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reporting_patients_within_five_percent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    roster = spark.read.parquet(os.path.join(folder, "patient_roster.parquet")).select("patient_id", "store_id")
    samples = health.health_export_ingest(spark, folder)
    exact = {
        (r.store_id, r.month): r.n
        for r in samples.join(roster, "patient_id")
        .groupBy("store_id", month_start(local_day("start_at", "utc_offset_min")).alias("month"))
        .agg(F.countDistinct("patient_id").alias("n")).collect()
    }
    got = {(r.store_id, r.month): r.patients for r in clinic.reporting_patients_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
