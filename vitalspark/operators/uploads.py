"""Uploads of health exports: status history, failures, delivery lag, coverage
and data-quality counts.

``upload_events`` is a status log: ``seq`` orders it (higher is later) and is
unique per event, so "latest" is always ``max_by(..., seq)``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.times import hours_between, local_day, month_start, whole_days_between
from vitalspark.operators.ingest import BAD_DATE, BAD_ORDER, BAD_VALUE, SAMPLE_KEY, SKIPPED, VALID
from vitalspark.operators.ordering import last_value, rank_in_order
from vitalspark.sources.sinks import keep

STATUSES = ("received", "processed", "partial", "failed")


def status_summary(events: DataFrame) -> DataFrame:
    """Per upload: patient and status of the highest seq, first event time, distinct events."""
    return events.groupBy("upload_id").agg(
        F.max_by("patient_id", "seq").alias("patient_id"),
        F.max_by("status", "seq").alias("status"),
        F.countDistinct("seq").alias("n_events"),
        F.min("event_at").alias("first_event_at"),
    )


def status_history(events: DataFrame) -> DataFrame:
    """Status summary ranked newest first within each patient.

    After aggregation there is one row per upload, so the ranking window per
    patient holds that patient's uploads only.
    """
    summary = status_summary(events)
    # Newest first, nulls last: the bucket (negated day, nulls after every day)
    # follows that order, so a patient with very many uploads is ranked in pieces.
    bucket = F.coalesce(-F.unix_date(F.to_date("first_event_at")), F.lit(1 << 30))
    ranked = rank_in_order(
        summary, ["patient_id"], [F.col("first_event_at").desc_nulls_last(), F.col("upload_id").asc()],
        bucket, "position",
    )
    return ranked.withColumn("position", F.col("position").cast("int")).select(
        "upload_id", "patient_id", "first_event_at", "status", "n_events", "position"
    )


def failure_report(events: DataFrame) -> DataFrame:
    """Uploads that failed, were partial, or were only ever received."""
    per = events.groupBy("upload_id").agg(
        F.max_by("patient_id", "seq").alias("patient_id"),
        F.max_by("status", "seq").alias("final_status"),
        F.max_by("event_at", "seq").alias("_final_at"),
        F.min("event_at").alias("_first_at"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("status") == "received").alias("receipts"),
        F.count_if(F.col("status") == "partial").alias("_partial"),
        F.count("*").alias("_rows"),
    )
    stalled = F.col("receipts") == F.col("_rows")
    return per.filter((F.col("failures") > 0) | (F.col("_partial") > 0) | stalled).select(
        "upload_id", "patient_id", "final_status", "failures", "receipts",
        hours_between(F.col("_final_at"), F.col("_first_at")).alias("hours_to_final"),
        (F.col("final_status") == "processed").alias("recovered"),
    )


def retry_lag(events: DataFrame) -> DataFrame:
    """For each upload that ended failed, the patient's next upload that ended
    processed, and how long the patient went without a working upload.

    An upload ends with the status of its highest seq; it failed at that
    event's time and a processed upload counts from its first event. The next
    success is the earliest processed upload first seen at or after the failure
    (the lowest upload_id among those seen at the same instant), found by an
    as-of lookup in reverse time order that sorts per (patient, day), so a
    patient with very many uploads still spreads over many tasks. One row per
    failed upload with a known failure time; the next columns stay null while
    no later upload has succeeded.
    """
    ends = events.groupBy("upload_id").agg(
        F.max_by("patient_id", "seq").alias("patient_id"),
        F.max_by("status", "seq").alias("final_status"),
        F.max_by("event_at", "seq").alias("final_at"),
        F.min("event_at").alias("first_at"),
    )
    failed = ends.filter((F.col("final_status") == "failed") & F.col("final_at").isNotNull())
    successes = (
        ends.filter((F.col("final_status") == "processed") & F.col("first_at").isNotNull())
        .groupBy("patient_id", "first_at")
        .agg(F.min("upload_id").alias("next_upload_id"))
    )
    found = F.struct(F.col("first_at").alias("next_received_at"), "next_upload_id")
    marks = successes.select(
        "patient_id", F.lit(None).cast("string").alias("upload_id"), F.col("first_at").alias("_at"),
        F.lit(0).alias("_kind"), found.alias("_next"),
    )
    probes = failed.select(
        "patient_id", "upload_id", F.col("final_at").alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(marks.schema["_next"].dataType).alias("_next"),
    )
    # Latest first; at one instant the success comes before the failure it answers.
    backwards = F.struct((-F.unix_micros("_at")).alias("_t"), F.col("_kind"))
    looked_up = last_value(
        marks.unionByName(probes), ["patient_id"], backwards, "_next", -F.unix_date(F.to_date("_at")), "_found"
    ).filter(F.col("_kind") == 1)
    return looked_up.select(
        "upload_id", "patient_id", F.col("_at").alias("failed_at"),
        F.col("_found.next_upload_id").alias("next_upload_id"),
        F.col("_found.next_received_at").alias("next_received_at"),
        hours_between(F.col("_found.next_received_at"), F.col("_at")).alias("lag_hours"),
    )


def export_times(classified: DataFrame) -> DataFrame:
    """Per upload: its patient and latest readable export instant."""
    return classified.groupBy("upload_id").agg(
        F.min("patient_id").alias("patient_id"), F.max("exported_at").alias("exported_at")
    )


def delivery_lag(classified: DataFrame, events: DataFrame) -> DataFrame:
    """Seconds from an export being made to the platform receiving it."""
    received = events.filter((F.col("status") == "received") & F.col("event_at").isNotNull()).groupBy(
        "upload_id"
    ).agg(F.min("event_at").alias("received_at"))
    exported = export_times(classified).filter(F.col("exported_at").isNotNull())
    return exported.join(received, "upload_id").select(
        "upload_id", "patient_id", "exported_at", "received_at",
        (F.unix_seconds("received_at") - F.unix_seconds("exported_at")).alias("lag_seconds"),
    )


def quality_report(classified: DataFrame) -> DataFrame:
    """Per upload: rows by validation outcome; the five counts add up to rows."""
    s = F.col("status")
    return classified.groupBy("upload_id").agg(
        F.min("patient_id").alias("patient_id"),
        F.count("*").alias("rows"),
        *[F.count_if(s == name).alias(name) for name in (VALID, SKIPPED, BAD_DATE, BAD_ORDER, BAD_VALUE)],
    )


def coverage(classified: DataFrame) -> DataFrame:
    """What each upload holds: local date range and distinct samples per metric."""
    valid = classified.filter(F.col("status") == VALID)
    exported = export_times(classified).select("upload_id", "exported_at")
    distinct = valid.groupBy("upload_id", *SAMPLE_KEY).agg(
        F.min(local_day("start_at", "utc_offset_min")).alias("_day")
    )
    per = distinct.groupBy("upload_id").agg(
        F.min("patient_id").alias("patient_id"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        *[F.count_if(F.col("metric") == m).alias(m) for m in ("hrv", "resting_hr", "steps", "sleep")],
    )
    return per.join(exported, "upload_id", "left")


def backfills(classified: DataFrame, min_lag_days: int = 14) -> DataFrame:
    """Uploads exported at least ``min_lag_days`` after their latest sample,
    per patient and UTC month of export."""
    per = classified.groupBy("upload_id").agg(
        F.min("patient_id").alias("patient_id"),
        F.max(F.when(F.col("status") == VALID, F.col("end_at"))).alias("_last_end"),
        F.max("exported_at").alias("_exported"),
        F.count_if(F.col("status") == VALID).alias("_valid_rows"),
    )
    per = per.withColumn("lag_days", whole_days_between(F.col("_exported"), F.col("_last_end")))
    late = per.filter(F.col("lag_days") >= min_lag_days)
    return late.groupBy("patient_id", month_start(F.to_date("_exported")).alias("export_month")).agg(
        F.count("*").alias("backfills"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.sum("_valid_rows").alias("samples"),
    )


def duplicate_report(valid: DataFrame) -> DataFrame:
    """Per patient: valid rows, distinct samples, repeats within an upload and
    samples seen under more than one upload. Three partial aggregations."""
    per_upload = valid.groupBy(*SAMPLE_KEY, "upload_id").agg(F.count("*").alias("_rows"))
    per_sample = per_upload.groupBy(*SAMPLE_KEY).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_uploads")
    )
    return per_sample.groupBy("patient_id").agg(
        F.sum("_rows").alias("records"),
        F.count("*").alias("samples"),
        F.sum(F.col("_rows") - F.col("_uploads")).alias("within_upload"),
        F.count_if(F.col("_uploads") > 1).alias("across_uploads"),
    )


def source_breakdown(samples: DataFrame) -> DataFrame:
    return samples.groupBy("patient_id", "source", "metric").agg(
        F.count("*").alias("samples"), F.min("start_at").alias("first_at"), F.max("end_at").alias("last_at")
    )


SAMPLE_CONTENT = [c for c in SAMPLE_KEY if c != "patient_id"]


def misfiled(valid: DataFrame) -> DataFrame:
    """Uploads that hold samples which also occur under another patient.

    Samples are equal if all but their patient is; nulls equal nulls. Such samples are found by a
    hash of their content, so only it and the patients are shuffled for all samples. What has a
    hash under several patients is then compared in full, and samples are counted for its uploads
    only. The samples and these finds are kept in the scratch folder: records are parsed once, and
    Spark knows the size of the finds when it picks its joins.
    """
    samples = keep(valid.select("upload_id", "patient_id", *SAMPLE_CONTENT), "held-samples")
    hashed = samples.withColumn("_content", F.xxhash64(*SAMPLE_CONTENT))
    owners = hashed.select("patient_id", "_content").distinct()
    mixed = owners.groupBy("_content").agg(F.count("*").alias("_owners")).filter("_owners > 1").select("_content")
    held = keep(hashed.join(keep(mixed, "mixed-content"), "_content", "left_semi").drop("_content").distinct(), "mixed-samples")
    others = held.select("patient_id", *SAMPLE_CONTENT).distinct()
    totals = (
        samples.join(held.select("upload_id", "patient_id").distinct(), ["upload_id", "patient_id"], "left_semi")
        .distinct().groupBy("upload_id", "patient_id").agg(F.count("*").alias("samples"))
    )

    def same(a: str, b: str) -> Column:
        return reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in SAMPLE_CONTENT])

    shared = (
        held.alias("h").join(others.alias("o"), same("h", "o") & (F.col("h.patient_id") != F.col("o.patient_id")))
        .groupBy("h.upload_id", "h.patient_id", F.col("o.patient_id").alias("other_patient_id"))
        .agg(F.count("*").alias("shared"))
    )
    return shared.join(totals, ["upload_id", "patient_id"]).select(
        "upload_id", "patient_id", "other_patient_id", "samples", "shared"
    )
