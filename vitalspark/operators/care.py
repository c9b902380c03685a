"""Views that bring a patient's codes, uploads and health data together: what needs a
follow-up, what a patient sees, what happened when, who keeps reporting, and an extract
for research that names nobody.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.shipping import ship_by_value
from vitalspark.functions.times import week_start

METRICS = ("hrv", "resting_hr", "steps", "sleep")
REASONS = ("alerted", "silent", "upload_failed", "no_access")


def uploads_before(events: DataFrame, as_of: Column) -> DataFrame:
    """Per patient: uploads with an event before ``as_of`` and the status on the last of these events."""
    return events.filter(F.col("event_at") < as_of).groupBy("patient_id").agg(
        F.countDistinct("upload_id").alias("uploads"), F.max_by("status", "seq").alias("last_upload_status")
    )


def follow_up_worklist(roster: DataFrame, reasons: dict[str, DataFrame]) -> DataFrame:
    """Patients of ``roster`` with at least one reason for a follow-up.

    ``reasons`` maps each of ``REASONS`` to the patients it holds for. The marks are
    gathered into one row per patient first, so the roster is joined once.
    """
    marks = None
    for name in REASONS:
        rows = reasons[name].select("patient_id", F.lit(name).alias("reason"))
        marks = rows if marks is None else marks.unionByName(rows)
    per_patient = marks.groupBy("patient_id").agg(
        *[F.max(F.col("reason") == name).alias(name) for name in REASONS]
    )
    return roster.select("store_id", "patient_id", "display_label").distinct().join(per_patient, "patient_id").select(
        "store_id", "patient_id", "display_label", *REASONS
    )


def latest_between(rows: DataFrame, day: str, value: str, first: str, last: str, name: str) -> DataFrame:
    """Each patient's ``value`` on the latest ``day`` from ``first`` to ``last``."""
    within = F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return rows.filter(within).groupBy("patient_id").agg(F.max_by(value, day).alias(name))


def patient_dashboard(admitted: DataFrame, uploads: DataFrame, *signals: DataFrame) -> DataFrame:
    """Each admitted session beside its own patient's uploads and signals.

    ``admitted`` carries the patient of the session's code; a session without one shows
    no uploads and no signals.
    """
    out = admitted
    for side in (uploads, *signals):
        out = out.join(side, "patient_id", "left")
    return out.select(
        "store_id", "device_id", "patient_id", "patient_label",
        F.coalesce("uploads", F.lit(0)).cast("bigint").alias("uploads"), "last_upload_status",
        "hrv_7d", "hrv_change", "hrv_pct_change", "sleep_spread_min", "recovery_band",
    )


def patient_timeline(roster: DataFrame, codes: DataFrame, events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Enrollment, codes, uploads and alerts of every patient as (patient_id, at, kind, ref_id).

    Events without a time are left out; equal ones are listed once.
    """
    def event(at: str | Column, kind: str | Column, ref: str) -> list[Column]:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        at = F.col(at) if isinstance(at, str) else at
        return [at.cast("timestamp").alias("at"), kind.alias("kind"), F.col(ref).alias("ref_id")]

    linked = codes.filter(F.col("patient_id").isNotNull())
    steps = F.array(
        F.struct(*event("created_at", "code_issued", "id")), F.struct(*event("redeemed_at", "code_redeemed", "id"))
    )
    rows = (
        roster.select("patient_id", *event("enrolled_at", "enrolled", "store_id"))
        .unionByName(linked.select("patient_id", F.inline(steps)))
        .unionByName(events.select("patient_id", *event("event_at", F.concat(F.lit("upload_"), "status"), "upload_id")))
        .unionByName(alerts.select("patient_id", *event("day", "alert", "rule_id")))
    )
    return rows.filter(F.col("at").isNotNull()).distinct()


def visit_briefing(visits: DataFrame, values: DataFrame, alerts: DataFrame, days: int = 28) -> DataFrame:
    """Four rows per planned or past visit, one for each of ``METRICS``: what changed since the last held one.

    The period runs from the day of the patient's latest held visit before this one's day
    (``days`` days back, if there was none) to the day before; ``earlier_mean`` covers the
    ``days`` days before it. Cancelled visits get no rows, repeated rows count once. Periods
    are worked out once per patient and day, however many visits share them.
    """
    visits = visits.dropDuplicates(["visit_id"]).withColumn("visit_day", F.to_date("visit_at"))
    dated = visits.groupBy("patient_id", "visit_day").agg(F.max(F.col("status") == "held").alias("_held"))
    before = Window.partitionBy("patient_id").orderBy("visit_day").rowsBetween(Window.unboundedPreceding, -1)
    periods = dated.select(
        "patient_id", "visit_day", F.max(F.when(F.col("_held"), F.col("visit_day"))).over(before).alias("since")
    ).withColumn("_first", F.coalesce("since", F.date_sub("visit_day", days)))
    seen = values.select("patient_id", "metric", "day", "value", F.lit(0).alias("alert")).unionAll(
        alerts.select("patient_id", "metric", "day", F.lit(None).cast("double"), F.lit(1))
    )
    within = (F.col("day") < F.col("visit_day")) & (F.col("day") >= F.date_sub("_first", days))
    current = F.col("day") >= F.col("_first")
    found = periods.join(seen, "patient_id").filter(within).groupBy("patient_id", "visit_day", "metric").agg(
        F.count(F.when(current, F.col("value"))).cast("int").alias("days"),
        F.avg(F.when(current, F.col("value"))).alias("mean_value"),
        F.avg(F.when(~current, F.col("value"))).alias("earlier_mean"),
        F.sum(F.when(current, F.col("alert"))).alias("alerts"),
    )
    due = visits.filter("status <> 'cancelled'").join(periods.drop("_first"), ["patient_id", "visit_day"])
    due = due.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in METRICS])))
    return due.join(found, ["patient_id", "visit_day", "metric"], "left").select(
        "visit_id", "store_id", "patient_id", "metric", "since", F.coalesce("days", F.lit(0)).alias("days"),
        "mean_value", "earlier_mean", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
    )


#: LOINC code and UCUM unit of each metric in hospital records.
OBSERVATION_CODES = {
    "hrv": ("80404-7", "ms"),
    "resting_hr": ("40443-4", "/min"),
    "steps": ("41950-7", "{steps}/d"),
    "sleep": ("93832-4", "min"),
}


def observations(roster: DataFrame, values: DataFrame) -> DataFrame:
    """Daily values of roster patients as FHIR R4 Observations, each ``resource`` one line of JSON.

    The id is a digest of patient, metric and day, so a later export replaces the resource
    when the value has changed. No name or label is passed on.
    """
    code, unit = (
        F.element_at(F.create_map(*[F.lit(x) for m, pair in OBSERVATION_CODES.items() for x in (m, pair[i])]), F.col("metric"))
        for i in (0, 1)
    )
    day = F.date_format("day", "yyyy-MM-dd")
    resource = F.to_json(F.struct(
        F.lit("Observation").alias("resourceType"),
        # The patient id comes last: metric and day have no line break, so no two keys read alike.
        F.sha2(F.concat_ws("\n", "metric", day, "patient_id"), 256).alias("id"),
        F.lit("final").alias("status"),
        F.struct(F.array(F.struct(F.lit("http://loinc.org").alias("system"), code.alias("code"))).alias("coding")).alias("code"),
        F.struct(F.struct(F.col("patient_id").alias("value")).alias("identifier")).alias("subject"),
        day.alias("effectiveDateTime"),
        F.struct(
            F.col("value"), F.lit("http://unitsofmeasure.org").alias("system"), unit.alias("code")
        ).alias("valueQuantity"),
    ))
    enrolled = roster.select("patient_id").distinct()
    return values.join(enrolled, "patient_id", "left_semi").select("patient_id", "metric", "day", resource.alias("resource"))


def reporting_retention(roster: DataFrame, values: DataFrame) -> DataFrame:
    """Per clinic and week of first data, how many patients report in each later week.

    A patient's weeks are at most one per calendar week, so they fit one row.
    """
    weeks = values.select("patient_id", week_start("day").alias("week")).groupBy("patient_id").agg(
        F.collect_set("week").alias("weeks")
    )
    counts = (
        roster.select("patient_id", "store_id").distinct().join(weeks, "patient_id")
        .select("store_id", F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
        .groupBy("store_id", "first_week", "week").agg(F.count("*").alias("reporting"))
    )
    week_no = (F.datediff("week", "first_week") / 7).cast("int").alias("week_no")
    last_week = counts.agg(F.max("week")).scalar()
    groups = counts.filter("week = first_week").select(
        "store_id", "first_week", F.col("reporting").alias("patients"),
        F.explode(F.sequence("first_week", last_week, F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )
    reporting = F.coalesce("reporting", F.lit(0)).cast("bigint")
    return groups.join(counts, ["store_id", "first_week", "week"], "left").select(
        "store_id", "first_week", week_no, "patients", reporting.alias("reporting"),
        (reporting / F.col("patients")).alias("share"),
    )


# ---------------------------------------------------------------- research

def _random_ids(keys: pd.Series) -> pd.Series:
    return pd.Series([secrets.token_hex(16) for _ in range(len(keys))])


ship_by_value(__name__)
random_ids = F.pandas_udf(_random_ids, T.StringType()).asNondeterministic()


def new_study_ids(patients: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(study_id, patient_id) of patients without a study number yet.

    Numbers come from the system's secure generator, so nothing about a patient leads to
    them. Write the result before use: computed again, it would hold other numbers.
    """
    fresh = patients.select("patient_id").distinct()
    if known is not None:
        fresh = fresh.join(known, "patient_id", "left_anti")
    return fresh.select(random_ids("patient_id").alias("study_id"), "patient_id")


def research_extract(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily values under study numbers, days counted from each patient's first."""
    first = F.min("day").over(Window.partitionBy("patient_id"))
    return values.withColumn("study_day", F.datediff("day", first)).join(keys, "patient_id").select(
        "study_id", "metric", "study_day", "value"
    )
