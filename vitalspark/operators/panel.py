"""Clinician views that combine the roster, the code ledger, sessions and health data.

Health data is aggregated per patient before it meets the roster, so a patient
with a very large history is collapsed map-side and the joins see one row per
patient and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.status import code_status, is_redeemable
from vitalspark.functions.times import local_day, month_start, week_start, whole_days_between
from vitalspark.operators.signals import metric_values

NUMERIC = ("hrv", "resting_hr", "steps")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).alias(c)


def newest_code_status(codes: DataFrame, keys: list[str], as_of: Column) -> DataFrame:
    """Status of the newest code (latest created_at, then highest seq) per key."""
    newest = codes.groupBy(*keys).agg(
        F.max_by(F.struct("revoked", "redeemed_at", "expires_at"), F.struct("created_at", "seq")).alias("_c")
    )
    return newest.select(*keys, "_c.*").select(*keys, code_status(as_of).alias("code_status"))


def patient_directory(roster: DataFrame, codes: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    linked = codes.filter(F.col("patient_id").isNotNull())
    status = newest_code_status(linked, ["patient_id"], as_of)
    uploads = events.groupBy("patient_id").agg(
        F.countDistinct("upload_id").alias("uploads"), F.max("event_at").alias("last_upload_at")
    )
    return roster.join(status, "patient_id", "left").join(uploads, "patient_id", "left").select(
        "patient_id", "store_id", "display_label", "code_status", _zero("uploads"), "last_upload_at"
    )


def patient_code_history(roster: DataFrame, codes: DataFrame, as_of: Column) -> DataFrame:
    per = codes.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count("*").alias("issued"),
        F.count_if(F.col("redeemed_at").isNotNull()).alias("redeemed"),
        F.count_if(F.col("revoked")).alias("revoked"),
        F.count_if(is_redeemable(as_of)).alias("usable"),
        F.max("created_at").alias("last_issued_at"),
    )
    return roster.join(per, "patient_id", "left").select(
        "patient_id", "store_id", *[_zero(c) for c in ("issued", "redeemed", "revoked", "usable")],
        "last_issued_at",
    )


def invite_gaps(roster: DataFrame, codes: DataFrame, as_of: Column) -> DataFrame:
    """Roster patients with no code of their store that is unrevoked and unexpired."""
    linked = codes.filter(F.col("patient_id").isNotNull())
    helps = ~F.col("revoked") & F.col("expires_at").isNotNull() & (as_of < F.col("expires_at"))
    helping = linked.filter(helps).select("patient_id", "store_id").distinct()
    status = newest_code_status(linked, ["patient_id", "store_id"], as_of).withColumnRenamed(
        "code_status", "last_code_status"
    )
    return (
        roster.join(helping, ["patient_id", "store_id"], "left_anti")
        .join(status, ["patient_id", "store_id"], "left")
        .select("patient_id", "store_id", "display_label", "last_code_status")
    )


def onboarding(roster: DataFrame, codes: DataFrame, samples: DataFrame) -> DataFrame:
    redeemed = codes.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min("redeemed_at").alias("first_redeemed_at")
    )
    first = samples.groupBy("patient_id").agg(F.min("start_at").alias("first_sample_at"))
    out = roster.join(redeemed, "patient_id", "left").join(first, "patient_id", "left")
    return out.select(
        "patient_id", "store_id", "enrolled_at", "first_redeemed_at", "first_sample_at",
        whole_days_between(F.col("first_redeemed_at"), F.col("enrolled_at")).alias("days_to_redeem"),
        whole_days_between(F.col("first_sample_at"), F.col("enrolled_at")).alias("days_to_data"),
    )


def patient_devices(validated: DataFrame) -> DataFrame:
    """Per linked patient: sessions pointing at their codes and how many are valid."""
    return validated.filter(F.col("code_patient_id").isNotNull()).groupBy(
        F.col("code_patient_id").alias("patient_id")
    ).agg(
        F.count("*").alias("devices"),
        F.count_if("valid").alias("valid_devices"),
        F.countDistinct("store_id").alias("stores"),
        F.max("redeemed_at").alias("last_redeemed_at"),
    )


def session_orphans(snapshots: DataFrame, unreadable: DataFrame, validated: DataFrame) -> DataFrame:
    reasons = ("no_code_id", "code_missing", "revoked", "not_redeemed", "expired")
    devices = snapshots.groupBy("store_id").agg(F.count("*").alias("devices"))
    bad = unreadable.groupBy("store_id").agg(F.count("*").alias("unreadable"))
    per = validated.groupBy("store_id").agg(
        F.count_if("valid").alias("valid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
    )
    return devices.join(bad, "store_id", "left").join(per, "store_id", "left").select(
        "store_id", "devices", _zero("unreadable"), _zero("valid"), *[_zero(r) for r in reasons]
    )


# ---------------------------------------------------------------- clinic views

def today_summary(roster: DataFrame, values: DataFrame, day: str) -> DataFrame:
    """Patients enrolled, reporting, silent and alerted per store on one day.

    ``values``: daily values of all metrics beside the rules that they break
    (``signals.with_broken_rules``, values without any included).
    """
    end_of_day = F.lit(day).cast("date").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    today = values.filter(F.col("day") == F.lit(day).cast("date")).groupBy("patient_id").agg(
        F.lit(True).alias("_reporting"), F.when(F.count("rule_id") > 0, F.lit(True)).alias("_alerted")
    )
    enrolled = F.col("enrolled_at") < end_of_day
    flagged = roster.join(today, "patient_id", "left")
    per = flagged.groupBy("store_id").agg(
        F.count_if(enrolled).alias("enrolled"),
        F.count_if(enrolled & F.col("_reporting").isNotNull()).alias("reporting"),
        F.count_if(enrolled & F.col("_alerted").isNotNull()).alias("alerted"),
    )
    return per.select(
        "store_id", "enrolled", "reporting", (F.col("enrolled") - F.col("reporting")).alias("silent"), "alerted"
    )


def clinic_weekly(roster: DataFrame, daily: DataFrame, nights: DataFrame) -> DataFrame:
    values = metric_values(daily, nights).join(roster.select("patient_id", "store_id"), "patient_id")
    values = values.withColumn("week_start", week_start("day"))

    def avg_of(metric: str) -> Column:
        return F.avg(F.when(F.col("metric") == metric, F.col("value")))

    return values.groupBy("store_id", "week_start").agg(
        F.countDistinct("patient_id").alias("reporting"),
        avg_of("hrv").alias("avg_hrv"),
        avg_of("resting_hr").alias("avg_rhr"),
        avg_of("steps").alias("avg_steps"),
        avg_of("sleep").alias("avg_sleep_min"),
    )


def metric_completeness(samples: DataFrame, daily: DataFrame, nights: DataFrame) -> DataFrame:
    months = samples.select(
        "patient_id", month_start(local_day("start_at", "utc_offset_min")).alias("month")
    ).distinct()
    per_day = daily.groupBy("patient_id", "day").agg(
        *[F.max(F.col("metric") == m).alias(f"_{m}") for m in NUMERIC]
    )
    per_month = per_day.groupBy("patient_id", month_start("day").alias("month")).agg(
        F.count_if("_hrv").cast("int").alias("hrv_days"),
        F.count_if("_resting_hr").cast("int").alias("rhr_days"),
        F.count_if("_steps").cast("int").alias("steps_days"),
        F.count_if(F.col("_hrv") & F.col("_resting_hr") & F.col("_steps")).cast("int").alias("full_days"),
    )
    slept = nights.groupBy("patient_id", month_start("night").alias("month")).agg(
        F.count("*").cast("int").alias("sleep_nights")
    )
    out = months.join(per_month, ["patient_id", "month"], "left").join(slept, ["patient_id", "month"], "left")
    return out.select(
        "patient_id", "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("hrv_days", "rhr_days", "steps_days", "sleep_nights")],
        F.dayofmonth(F.last_day("month")).cast("int").alias("days_in_month"),
        F.coalesce(F.col("full_days"), F.lit(0)).cast("int").alias("full_days"),
    )


def patient_record(roster: DataFrame, daily: DataFrame, nights: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested roster patients with each metric's latest daily value and its day."""
    wanted = roster.join(ids.select("patient_id").distinct(), "patient_id", "left_semi")
    latest = daily.groupBy("patient_id").pivot("metric", list(NUMERIC)).agg(
        F.max_by("value", "day").alias("v"), F.max("day").alias("d")
    )
    sleep = nights.groupBy("patient_id").agg(
        F.max_by("minutes_asleep", "night").alias("sleep_minutes"), F.max("night").alias("sleep_night")
    )
    out = wanted.join(latest, "patient_id", "left").join(sleep, "patient_id", "left")
    return out.select(
        "patient_id", "store_id", "display_label",
        F.col("hrv_v").alias("hrv"), F.col("hrv_d").alias("hrv_day"),
        F.col("resting_hr_v").alias("resting_hr"), F.col("resting_hr_d").alias("resting_hr_day"),
        F.col("steps_v").alias("steps"), F.col("steps_d").alias("steps_day"),
        "sleep_minutes", "sleep_night",
    )


def patient_silence(roster: DataFrame, samples: DataFrame, as_of_day: str, threshold_days: int = 7) -> DataFrame:
    d = F.lit(as_of_day).cast("date")
    days = samples.select("patient_id", local_day("start_at", "utc_offset_min").alias("day")).filter(F.col("day") <= d)
    last = days.groupBy("patient_id").agg(F.max("day").alias("last_day"))
    out = roster.join(last, "patient_id", "left")
    return out.filter(F.col("last_day").isNull() | (F.col("last_day") < F.date_sub(d, threshold_days))).select(
        "patient_id", "store_id", "last_day", F.datediff(d, F.col("last_day")).cast("int").alias("silent_days")
    )


def samples_per_day(samples: DataFrame) -> DataFrame:
    """(patient_id, day, samples): counts collapse map-side before any join."""
    return samples.groupBy("patient_id", local_day("start_at", "utc_offset_min").alias("day")).agg(
        F.count("*").alias("samples")
    )


def activity_trend(roster: DataFrame, samples: DataFrame, start: str, end: str) -> DataFrame:
    """Samples per roster store and calendar day in [start, end], zero-filled."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    counts = (
        samples_per_day(samples).filter((F.col("day") >= s) & (F.col("day") <= e))
        .join(roster.select("patient_id", "store_id"), "patient_id")
        .groupBy("store_id", "day").agg(F.sum("samples").alias("samples"))
    )
    calendar = roster.select("store_id").distinct().withColumn("day", F.explode(F.sequence(s, e)))
    return calendar.join(counts, ["store_id", "day"], "left").select(
        "store_id", "day", F.date_format("day", "E").alias("weekday"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
    )


def hrv_quantiles(roster: DataFrame, daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    hrv = daily.filter(F.col("metric") == "hrv").join(roster.select("patient_id", "store_id"), "patient_id")
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return hrv.groupBy("store_id", month_start("day").alias("month")).agg(
        F.count("*").alias("days"), q.alias("_q")
    ).select("store_id", "month", "days", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def reporting_patients(roster: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct reporting patients per store and month.

    Samples first collapse to distinct (patient, month) pairs map-side, which
    bounds the data that reaches the roster join by patients x months; the count
    over those pairs is then exact, which the approximate contract allows.
    """
    months = samples.select(
        "patient_id", month_start(local_day("start_at", "utc_offset_min")).alias("month")
    ).distinct()
    return months.join(roster.select("patient_id", "store_id"), "patient_id").groupBy("store_id", "month").agg(
        F.count("*").alias("patients")
    )


def alert_digest(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    joined = alerts.join(roster.select("patient_id", "store_id"), "patient_id")
    return joined.groupBy("store_id", "day", "rule_id").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.when(F.first("direction") == "below", F.min("ratio_observed")).otherwise(F.max("ratio_observed")).alias(
            "worst_ratio"
        ),
    )
