"""Jobs over stored device sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.functions.times import ts_lit
from vitalspark.operators import panel
from vitalspark.operators import sessions as S
from vitalspark.plans.access import AS_OF, decided_attempts
from vitalspark.sources import sinks
from vitalspark.sources.payloads import load_sessions
from vitalspark.sources.tables import changes, read_table, read_unique


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique(spark, folder, "session_snapshots")


def session_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions parsed from stored device payloads."""
    sessions, _ = load_sessions(_snapshots(spark, folder))
    return sessions


def validated(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return S.validate(session_snapshot_load(spark, folder), read_table(spark, folder, "code_ledger"), ts_lit(as_of))


def sessions_validate(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Each session with its first failing check."""
    return validated(spark, folder, as_of).select("store_id", "device_id", "code_id", "valid", "reason")


def sessions_gate(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Sessions admitted to the patient dashboard."""
    return S.gate(session_snapshot_load(spark, folder), read_table(spark, folder, "code_ledger"), ts_lit(as_of))


def sessions_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions left after signed-out devices are removed."""
    cleared = S.clear(session_snapshot_load(spark, folder), changes(spark, folder, "sign_out"))
    return cleared.select("store_id", "device_id", "code_id")


def sessions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions updated with the sessions a batch of redemptions opens."""
    new = S.from_redemptions(decided_attempts(spark, folder))
    return S.upsert(session_snapshot_load(spark, folder), new)


def publish_sessions(spark: SparkSession, folder: str, sessions_root: str) -> str:
    """Write the upserted sessions as a new version of the sessions table."""
    return sinks.write_snapshot(sessions_upsert(spark, folder), sessions_root)


def session_orphans(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per clinic, how device sessions fail validation."""
    snaps = _snapshots(spark, folder)
    sessions, unreadable = load_sessions(snaps)
    validated = S.validate(sessions, read_table(spark, folder, "code_ledger"), ts_lit(as_of))
    return panel.session_orphans(snaps, unreadable, validated)


def patient_devices(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per linked patient, device sessions pointing at their codes and how many are valid."""
    return panel.patient_devices(validated(spark, folder, as_of))
