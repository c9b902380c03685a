"""Clinician panel jobs: roster, directory, records, daily cards and clinic reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.times import ts_lit
from vitalspark.operators import panel as P
from vitalspark.operators import roster as RO
from vitalspark.operators import signals as G
from vitalspark.plans.access import AS_OF
from vitalspark.plans.health import daily, nights, samples
from vitalspark.sources import sinks
from vitalspark.sources.tables import read_table, read_unique

TODAY = "2024-04-15"
SILENCE_AS_OF = "2024-06-30"
TREND_START, TREND_END = "2024-03-04", "2024-03-31"


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_roster")


def patient_directory(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.patient_directory(
        _roster(spark, folder), read_table(spark, folder, "code_ledger"),
        read_unique(spark, folder, "upload_events"), ts_lit(as_of),
    )


def patient_code_history(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.patient_code_history(_roster(spark, folder), read_table(spark, folder, "code_ledger"), ts_lit(as_of))


def roster_invite_gaps(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.invite_gaps(_roster(spark, folder), read_table(spark, folder, "code_ledger"), ts_lit(as_of))


def patient_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    return P.onboarding(_roster(spark, folder), read_table(spark, folder, "code_ledger"), samples(spark, folder))


def patient_silence(spark: SparkSession, folder: str, as_of_day: str = SILENCE_AS_OF, days: int = 7) -> DataFrame:
    return P.patient_silence(_roster(spark, folder), samples(spark, folder), as_of_day, days)


def patient_record(spark: SparkSession, folder: str) -> DataFrame:
    """Latest daily values of the patients named in issue requests."""
    ids = read_unique(spark, folder, "code_requests").filter(F.col("patient_id").isNotNull())
    wanted = ids.select("patient_id").distinct()
    return P.patient_record(
        _roster(spark, folder), daily(spark, folder, patients=wanted), nights(spark, folder, patients=wanted), ids
    )


def _signals(spark: SparkSession, folder: str):
    return daily(spark, folder), nights(spark, folder)


def today_summary(spark: SparkSession, folder: str, day: str = TODAY) -> DataFrame:
    """One day's card per clinic, from the records of that day and of its baseline."""
    first = str(date.fromisoformat(day) - timedelta(days=G.BASELINE_DAYS))
    # Sleep has no last day: segments that run on belong to the night in which they began.
    values = G.metric_values(daily(spark, folder, since=first, until=day), nights(spark, folder, since=first))
    values = G.with_baseline(values, keys=("patient_id", "metric"))
    beside_rules = G.with_broken_rules(values, read_table(spark, folder, "alert_rules"), how="left")
    return P.today_summary(_roster(spark, folder), beside_rules, day)


def clinic_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    d, n = _signals(spark, folder)
    return P.clinic_weekly(_roster(spark, folder), d, n)


def metric_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return P.metric_completeness(samples(spark, folder), daily(spark, folder), nights(spark, folder))


def activity_trend(spark: SparkSession, folder: str, start: str = TREND_START, end: str = TREND_END) -> DataFrame:
    return P.activity_trend(_roster(spark, folder), samples(spark, folder, since=start, until=end), start, end)


def hrv_quantiles_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    return P.hrv_quantiles(_roster(spark, folder), daily(spark, folder, ("hrv",)))


def reporting_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.reporting_patients(_roster(spark, folder), samples(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    d, n = _signals(spark, folder)
    return P.alert_digest(G.alerts(d, n, read_table(spark, folder, "alert_rules")), _roster(spark, folder))


def patient_enroll(spark: SparkSession, folder: str) -> DataFrame:
    """The roster after bulk enrollment requests."""
    return RO.enroll(_roster(spark, folder), read_unique(spark, folder, "enroll_requests"))


def publish_roster(spark: SparkSession, folder: str, roster_root: str) -> str:
    """Write the roster after enrollment as a new version of the roster table."""
    return sinks.write_snapshot(patient_enroll(spark, folder), roster_root)


def enroll_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    return RO.request_audit(_roster(spark, folder), read_unique(spark, folder, "enroll_requests"))
