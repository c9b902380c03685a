"""Jobs that write tables: round trips, in-place merges and versioned switches."""

import os

from pyspark.sql import functions as F

from vitalspark.operators import codes as C
from vitalspark.plans import access, health, sessions
from vitalspark.sources import sinks


def _rows(df, columns=None):
    df = df.select(*(columns or sorted(df.columns)))
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_incremental_refresh_equals_full_daily(spark, small, tmp_path):
    samples_path, daily_path, log = (str(tmp_path / n) for n in ("samples", "daily", "merged_uploads"))
    old, new = health.split_uploads(spark, small)
    health.write_samples(spark, old, samples_path)
    health.save_daily(health.G.daily_summary(health.I.ingest(old)), daily_path)
    before = _files(daily_path)

    batch = health.merge_uploads(spark, new, samples_path, log)
    health.refresh_daily_table(spark, daily_path, samples_path, batch)

    full_samples = health.health_export_ingest(spark, small)
    got_samples = spark.read.parquet(samples_path).drop("month")
    assert _rows(got_samples) == _rows(full_samples)
    full_daily = health.daily_summary(spark, small)
    assert _rows(health.read_daily(spark, daily_path)) == _rows(full_daily)

    # Months the batch does not touch keep their files.
    touched = {r.month for r in health.G.daily_summary(batch).select(
        F.trunc("day", "month").alias("month")).distinct().collect()}
    after = _files(daily_path)
    for f, mtime in before.items():
        if not any(f"month={m}" in f for m in touched):
            assert after.get(f) == mtime, f


def test_merge_skips_uploads_already_merged(spark, small, tmp_path):
    samples_path, log = str(tmp_path / "samples"), str(tmp_path / "merged_uploads")
    old, new = health.split_uploads(spark, small)
    health.write_samples(spark, old, samples_path)
    health.merge_uploads(spark, new, samples_path, log)
    first = _rows(spark.read.parquet(samples_path))
    again = health.merge_uploads(spark, new, samples_path, log)
    assert again.count() == 0
    assert _rows(spark.read.parquet(samples_path)) == first


def test_merge_into_empty_table(spark, small, tmp_path):
    samples_path, log = str(tmp_path / "samples"), str(tmp_path / "merged_uploads")
    records = health._records(spark, small)
    health.merge_uploads(spark, records, samples_path, log)
    assert _rows(spark.read.parquet(samples_path).drop("month")) == _rows(health.health_export_ingest(spark, small))


def test_write_daily_round_trip(spark, small, tmp_path):
    path = str(tmp_path / "daily")
    health.write_daily(spark, small, path)
    assert _rows(health.read_daily(spark, path)) == _rows(health.daily_summary(spark, small))


def test_publish_redeem_batch(spark, small, tmp_path):
    out = access.publish_redeem_batch(spark, small, str(tmp_path))
    outcomes = spark.read.parquet(out["outcomes"])
    assert _rows(outcomes) == _rows(access.code_redeem_batch(spark, small))
    assert _rows(spark.read.parquet(out["sessions"])) == _rows(sessions.sessions_upsert(spark, small))

    ledger = spark.read.parquet(out["ledger"])
    won = outcomes.filter(F.col("outcome") == C.REDEEMED).select(
        "store_id", F.col("code_id").alias("id"), "attempted_at")
    stamped = ledger.join(won, ["store_id", "id"])
    assert won.count() == stamped.count()
    assert stamped.filter(F.col("redeemed_at") != F.col("attempted_at")).count() == 0
    original = access._ledger(spark, small)
    assert ledger.count() == original.count()
    untouched = ledger.join(won, ["store_id", "id"], "left_anti").select(*C.LEDGER_COLUMNS)
    assert _rows(untouched) == _rows(original.join(won, ["store_id", "id"], "left_anti").select(*C.LEDGER_COLUMNS))


def test_append_issued_codes(spark, small, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    access._ledger(spark, small).select(*C.LEDGER_COLUMNS).write.parquet(ledger_path)
    before = spark.read.parquet(ledger_path).count()
    issued = access.append_issued_codes(spark, small, ledger_path, str(tmp_path / "rejects"))
    issued_rows = _rows(issued.select(*C.LEDGER_COLUMNS))
    ledger = spark.read.parquet(ledger_path)
    assert ledger.count() == before + len(issued_rows)
    # The appended codes are the ones returned: persisted before reuse.
    assert _rows(ledger.join(issued.select("store_id", "id"), ["store_id", "id"], "left_semi")
                 .select(*C.LEDGER_COLUMNS)) == issued_rows
    assert ledger.groupBy("store_id", "seq").count().filter("count > 1").count() == 0
    rejects = sinks.read_snapshot(spark, str(tmp_path / "rejects"))
    assert rejects.filter(F.col("reason") != "expiry_out_of_range").count() == 0


def test_versioned_tables_switch_to_latest(spark, small, tmp_path):
    root = str(tmp_path / "export")
    first = access.publish_ledger_export(spark, small, root)
    second = access.publish_ledger_export(spark, small, root)
    assert first != second and sinks.current_path(spark, root) == second
    assert _rows(sinks.read_snapshot(spark, root)) == _rows(access.code_ledger_export(spark, small))
    ledger_root = str(tmp_path / "ledger")
    access.publish_ledger_changes(spark, small, ledger_root)
    assert _rows(sinks.read_snapshot(spark, ledger_root)) == _rows(access.ledger_apply_changes(spark, small))
