"""Jobs whose result plain SQL can state, compared with DuckDB running that SQL."""

import os

import duckdb
import pandas as pd
import pytest

from vitalspark.plans import access, health, reference_sql
# Jobs whose result must equal another job's statement: incremental maintenance
# over a split of the uploads gives the same table as computing over all of them.
SAME_AS = {
    "samples_merge": (health.samples_merge, "health_export_ingest"),
    "daily_summary_incremental": (health.daily_summary_incremental, "daily_summary"),
}
TABLES = (
    "code_ledger", "access_log", "upload_events", "health_records", "redeem_attempts", "alert_rules",
    "code_changes", "patient_roster", "code_requests", "enroll_requests", "session_snapshots",
    "code_snapshots",
)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, key, columns):
    df = df[columns].copy()
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif df[c].dtype == object and len(df) and hasattr(df[c].dropna().iloc[0] if df[c].notna().any() else None, "isoformat"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(df[c]):
            df[c] = df[c].astype("Int64")
        elif df[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
            df[c] = df[c].map(lambda v: None if v is None else tuple(v))
    return df.sort_values(key, na_position="first").reset_index(drop=True)


def test_snapshot_load_matches_sql_on_malformed_lists(spark, tmp_path):
    # Made-up stored code lists: broken JSON, wrong shapes and bad elements.
    good = '{"id":"a","code":"SC-AAAA-AAAA","patientLabel":"Ann","createdAt":"2024-01-02T03:04:05.678Z",' \
           '"expiresAt":"2024-01-09T03:04:05.678Z","revoked":false,"redeemedAt":null}'
    payloads = {
        "s-ok": f'[{good},{good.replace(chr(34) + "a" + chr(34), chr(34) + "b" + chr(34))}]',
        "s-truncated": f"[{good}",
        "s-single-quotes": "[{'id':'x'}]",
        "s-trailing": f"[{good}] x",
        "s-object": good,
        "s-scalar": f"[{good}, 5]",
        "s-empty": "[]",
        "s-blank": "  ",
        "s-null": None,
        "s-json-null": "null",
        "s-elements": "[" + ",".join([
            "null",
            good.replace('"revoked":false', '"revoked":"no"'),
            good.replace('"redeemedAt":null', '"redeemedAt":12'),
            good.replace('"redeemedAt":null', '"redeemedAt":"yesterday"'),
            good.replace('"redeemedAt":null', '"redeemedAt":"2024-01-03T00:00:00Z"'),
            good.replace('"createdAt":"2024-01-02T03:04:05.678Z"', '"createdAt":"soon"'),
            '{"revoked":true}',
            good.replace('"redeemedAt":null,', '').replace(',"redeemedAt":null', ''),
        ]) + "]",
    }
    folder = tmp_path / "lists"
    folder.mkdir()
    pd.DataFrame({"store_id": list(payloads), "payload": list(payloads.values())}).to_parquet(
        folder / "code_snapshots.parquet")
    got = access.code_snapshot_load(spark, str(folder)).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW code_snapshots AS SELECT * FROM read_parquet('{folder}/code_snapshots.parquet')")
    expected = con.execute(reference_sql("code_snapshot_load")).df()
    key = ["store_id", "seq"]
    assert set(got.store_id) == {"s-ok", "s-elements"}
    pd.testing.assert_frame_equal(
        _normal(got, key, list(got.columns)), _normal(expected, key, list(got.columns)), check_dtype=False
    )


def test_guessing_devices_match_sql_on_made_up_attempts(spark, tmp_path):
    # Made-up attempts: a device that guesses in bursts, one whose misses are
    # exactly 24 hours apart, one just too slow, ties at one instant, a device
    # without consent, a null device and a real code typed with spaces.
    import datetime as dt

    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = [("s1", "bot", f"XX-{i:04d}", True, base + dt.timedelta(minutes=53 * i)) for i in range(120)]
    rows += [("s1", "edge", f"E{i}", True, base + dt.timedelta(hours=12 * i)) for i in range(3)]
    rows += [("s1", "slow", f"L{i}", True, base + dt.timedelta(hours=12 * i, seconds=i)) for i in range(3)]
    rows += [("s2", "tied", f"T{i}", True, base) for i in range(3)]
    rows += [("s2", "shy", f"N{i}", False, base) for i in range(5)]
    rows += [("s2", None, f"U{i}", True, base + dt.timedelta(minutes=i)) for i in range(4)]
    rows += [("s1", "bot", " sc-aaaa-aaaa ", True, base + dt.timedelta(minutes=5))]
    attempts = pd.DataFrame(rows, columns=["store_id", "device_id", "raw_code", "consent", "attempted_at"])
    attempts.insert(1, "attempt_id", range(len(attempts)))
    attempts = attempts[["store_id", "attempt_id", "device_id", "raw_code", "consent", "attempted_at"]]
    ledger = pd.DataFrame([{
        "store_id": "s1", "id": "c1", "seq": 1, "code": "SC-AAAA-AAAA", "patient_id": "p1",
        "patient_label": "Ann", "created_at": base, "expires_at": base + dt.timedelta(days=7),
        "revoked": False, "redeemed_at": pd.NaT,
    }])
    folder = tmp_path / "attempts"
    folder.mkdir()
    attempts.to_parquet(folder / "redeem_attempts.parquet", coerce_timestamps="us")
    ledger.to_parquet(folder / "code_ledger.parquet", coerce_timestamps="us")
    got = access.code_guessing_devices(spark, str(folder)).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("redeem_attempts", "code_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(reference_sql("code_guessing_devices")).df()
    key = ["store_id", "device_id"]
    assert {"bot", "edge", "tied"} <= set(got.device_id.dropna())
    assert "slow" not in set(got.device_id.dropna())
    assert got.device_id.notna().all()
    pd.testing.assert_frame_equal(
        _normal(got, key, list(got.columns)), _normal(expected, key, list(got.columns)), check_dtype=False
    )
