"""Jobs that bring a patient's codes, uploads and health data together."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.times import ts_lit
from vitalspark.operators import care as C
from vitalspark.operators import devices as D
from vitalspark.operators import panel as P
from vitalspark.operators import signals as G
from vitalspark.plans import health
from vitalspark.operators.codes import REDEEMED
from vitalspark.plans.access import AS_OF, decided_attempts
from vitalspark.plans.sessions import validated
from vitalspark.session import scratch_path
from vitalspark.sources import sinks
from vitalspark.sources.tables import read_table, read_unique

WORKLIST_DAY = "2024-04-15"
ALERT_DAYS = 7
SILENT_DAYS = 7


def _days_before(day: str, days: int) -> str:
    return str(date.fromisoformat(day) - timedelta(days=days))


def follow_up_worklist(spark: SparkSession, folder: str, day: str = WORKLIST_DAY) -> DataFrame:
    """Enrolled patients who need a follow-up at the end of ``day``, with the reasons.

    They were alerted within a week, went silent, ended on a failed upload, or have no
    code to get in. Health records are read only as far back as baselines reach.
    """
    as_of = ts_lit(_days_before(day, -1))
    roster = read_table(spark, folder, "patient_roster").filter(F.col("enrolled_at") < as_of)
    first = _days_before(day, ALERT_DAYS - 1)
    since = _days_before(first, G.BASELINE_DAYS)
    alerts = G.alerts(
        health.daily(spark, folder, since=since, until=day), health.nights(spark, folder, since=since),
        read_table(spark, folder, "alert_rules"),
    )
    recent = health.samples(spark, folder, since=_days_before(day, SILENT_DAYS), until=day)
    uploads = C.uploads_before(read_unique(spark, folder, "upload_events"), as_of)
    return C.follow_up_worklist(roster, {
        "alerted": alerts.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(day).cast("date"))),
        "silent": P.patient_silence(roster, recent, day, SILENT_DAYS),
        "upload_failed": uploads.filter("last_upload_status = 'failed'"),
        "no_access": P.invite_gaps(roster, read_table(spark, folder, "code_ledger"), as_of),
    })


def patient_dashboard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """What each admitted session shows of its own patient's uploads and last week."""
    admitted = validated(spark, folder, as_of).filter("valid").withColumnRenamed("code_patient_id", "patient_id")
    patients = admitted.filter("patient_id IS NOT NULL").select("patient_id").distinct()
    last = _days_before(as_of[:10], 1)
    first = _days_before(last, 6)
    since = _days_before(first, G.BASELINE_DAYS)
    daily = health.daily(spark, folder, since=since, until=last, patients=patients)
    nights = health.nights(spark, folder, since=since, patients=patients)
    trend = G.weekly_trend(daily.filter("metric = 'hrv'")).filter(F.col("week_start") == F.lit(first).cast("date"))
    return C.patient_dashboard(
        admitted, C.uploads_before(read_unique(spark, folder, "upload_events"), ts_lit(as_of)),
        C.latest_between(G.hrv_rolling(daily), "day", "hrv_7d", first, last, "hrv_7d"),
        trend.select("patient_id", F.col("change").alias("hrv_change"), F.col("pct_change").alias("hrv_pct_change")),
        C.latest_between(G.sleep_consistency(nights), "night", "spread_min", first, last, "sleep_spread_min"),
        C.latest_between(G.recovery_view(daily, nights), "day", "band", first, last, "recovery_band"),
    )


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient's enrollment, codes, uploads and alerts in one dated list."""
    return C.patient_timeline(
        read_table(spark, folder, "patient_roster"), read_table(spark, folder, "code_ledger"),
        read_table(spark, folder, "upload_events"), health.alerts(spark, folder),
    )


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return G.metric_values(health.daily(spark, folder), health.nights(spark, folder))


def visit_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """For each clinic visit, what the patient's biosignals did since the last visit.

    Days and nights of patients with a visit are kept in the scratch folder, as both the
    values and the alerts read them. Patients are picked by their days, not by their
    records: a patient can have millions of records, which one task would have to sort.
    """
    visits = read_table(spark, folder, "visits")
    patients = visits.select("patient_id").distinct()
    daily, nights = (
        sinks.keep(rows.join(patients, "patient_id", "left_semi"), name)
        for rows, name in ((health.daily(spark, folder), "visit-days"), (health.nights(spark, folder), "visit-nights"))
    )
    alerts = G.alerts(daily, nights, read_table(spark, folder, "alert_rules"))
    return C.visit_briefing(visits, G.metric_values(daily, nights), alerts)


def shared_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of patients whose dashboards were opened on shared devices, directly or through others."""
    redeemed = decided_attempts(spark, folder).filter((F.col("outcome") == REDEEMED) & F.col("code_patient_id").isNotNull())
    return D.shared_device_groups(redeemed.select("device_id", F.col("code_patient_id").alias("patient_id")))


def observation_export(spark: SparkSession, folder: str) -> DataFrame:
    """Daily biosignals of roster patients as FHIR R4 Observations for hospital record systems."""
    return C.observations(read_table(spark, folder, "patient_roster"), _values(spark, folder))


def publish_observations(spark: SparkSession, folder: str, export_root: str) -> str:
    """Write the export as text files with one resource per line; the previous one stays current until then."""
    return sinks.write_snapshot(observation_export(spark, folder).select("resource"), export_root, kind="text")


def reporting_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic and week of first data, how many patients still send data in each later week."""
    return C.reporting_retention(read_table(spark, folder, "patient_roster"), _values(spark, folder))


def research_extract(spark: SparkSession, folder: str, keys_path: str | None = None) -> DataFrame:
    """Daily biosignals of roster patients under study numbers, without identities or dates.

    ``keys_path`` holds the key table (study_id, patient_id), apart from the extract.
    Patients without a number get one there first; those written stay as they are.
    Without a path the numbers serve this extract alone.
    """
    roster = read_table(spark, folder, "patient_roster")
    keys_path = keys_path or scratch_path(spark, "study-keys")
    known = spark.read.parquet(keys_path) if sinks.path_exists(spark, keys_path) else None
    sinks.append(C.new_study_ids(roster, known), keys_path)
    patients = roster.select("patient_id").distinct()
    values = _values(spark, folder).join(patients, "patient_id", "left_semi")
    return C.research_extract(values, spark.read.parquet(keys_path))
