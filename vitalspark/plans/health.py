"""Jobs over uploaded health exports: ingestion, per-patient signals and uploads.

Every job starts from ``health_records`` (one raw row per exported record) and
the shared classification in ``operators.ingest``; downstream signal jobs read
the deduplicated samples and the daily table derived from them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.times import local_day, month_start
from vitalspark.operators import ingest as I
from vitalspark.operators import pace as P
from vitalspark.operators import rhythm as R
from vitalspark.operators import shifts as S
from vitalspark.operators import signals as G
from vitalspark.operators import uploads as U
from vitalspark.session import scratch_path
from vitalspark.sources import exports, sinks
from vitalspark.sources.tables import read_table, read_unique

MERGE_CUTOFF = "2024-04-01 00:00:00"


#: Days by which the same instant's local dates, and their text, may differ at most.
DATE_MARGIN = 3

#: Records for each task that sorts samples; a task takes about 300 MB for as many.
RECORDS_PER_TASK = 500_000


def _records(
    spark: SparkSession, folder: str, metrics: tuple[str, ...] | None = None,
    since: str | None = None, until: str | None = None, patients: DataFrame | None = None,
) -> DataFrame:
    """Raw records, optionally only those that a job can need.

    ``metrics`` keeps the record types that carry them; ``since`` and ``until``
    keep the records that overlap these local days (and some around them, whose
    days a job tells apart once they are parsed); ``patients`` keeps those
    patients' records. Types and dates are compared as text, so the filters reach
    the Parquet scan. Parsing the record text is the costly step; it runs where
    each split is read (``spark.sql.files.maxPartitionBytes`` sets how large
    splits are).
    """
    records = read_table(spark, folder, "health_records")
    if metrics is not None:
        types = [t for t, m in I.METRIC_OF_RECORD_TYPE.items() if m in metrics]
        records = records.filter(F.col("record_type").isin(*types))
    if since is not None:
        records = records.filter(F.col("end_date") >= str(date.fromisoformat(since) - timedelta(days=DATE_MARGIN)))
    if until is not None:
        records = records.filter(F.col("start_date") < str(date.fromisoformat(until) + timedelta(days=DATE_MARGIN)))
    if patients is not None:
        records = records.join(patients, "patient_id", "left_semi")
    return records


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record with its validation outcome (unknown types included, as skipped)."""
    return I.classify_records(_records(spark, folder))


ALL_METRICS = tuple(I.METRIC_OF_RECORD_TYPE.values())


def sample_tasks(spark: SparkSession, folder: str) -> int | None:
    """Number of tasks to sort samples in, so that a larger table makes more tasks, not larger ones.

    Records are counted from the Parquet footers. None for small tables, which Spark deals out itself.
    """
    tasks = -(-read_table(spark, folder, "health_records").count() // RECORDS_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def samples(spark: SparkSession, folder: str, metrics: tuple[str, ...] = ALL_METRICS, **only) -> DataFrame:
    """Typed, deduplicated samples of the given metrics; ``only`` as in ``_records``."""
    return I.ingest(_records(spark, folder, metrics, **only), sample_tasks(spark, folder))


def daily(spark: SparkSession, folder: str, metrics: tuple[str, ...] = I.NUMERIC_METRICS, **only) -> DataFrame:
    return G.daily_summary(samples(spark, folder, metrics, **only))


def nights(spark: SparkSession, folder: str, **only) -> DataFrame:
    return G.sleep_nights(samples(spark, folder, ("sleep",), **only))


# ---------------------------------------------------------------- ingestion

def health_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated biosignal samples."""
    return samples(spark, folder)


def write_ingest(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Ingest and write: samples by month, the quarantine, and fully invalid uploads.

    The classification is written once and every output reads from it, so the
    raw records are parsed a single time.
    """
    staged = sinks.write_snapshot(classified(spark, folder), f"{out_root}/classified")
    rows = spark.read.parquet(staged)
    return {
        "samples": sinks.write_snapshot(I.with_month(I.ingest_classified(rows)), f"{out_root}/samples", ["month"]),
        "quarantine": sinks.write_snapshot(I.quarantine(rows), f"{out_root}/quarantine"),
        "invalid_uploads": sinks.write_snapshot(I.invalid_uploads(rows), f"{out_root}/invalid_uploads"),
    }


def health_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Known biosignal records that failed validation, with the reason, set aside for review."""
    return I.quarantine(classified(spark, folder))


def invalid_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose every record failed validation: exports to request again from the patient."""
    return I.invalid_uploads(classified(spark, folder))


def exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of all uploaded export files, and a row for each file that can't be read."""
    return exports.read_exports(read_table(spark, folder, "export_files"))


def export_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated biosignal samples from whole export files; damaged files give none."""
    return I.ingest(exports.readable(exported_records(spark, folder)))


def export_files_unreadable(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that can't be read, with the reason: exports to request again from the patient."""
    return exports.unreadable(exported_records(spark, folder))


def write_export_files(parsed: DataFrame, out_root: str) -> dict[str, str]:
    """Write what ``sources.exports.read_exports`` found: samples by month, files set aside, the quarantine.

    The files are parsed once, into a snapshot that the other tables are made from.
    """
    records = parsed.sparkSession.read.parquet(sinks.write_snapshot(parsed, f"{out_root}/records"))
    classified_records = I.classify_records(exports.readable(records))
    return {
        "samples": sinks.write_snapshot(I.with_month(I.ingest_classified(classified_records)), f"{out_root}/samples", ["month"]),
        "unreadable": sinks.write_snapshot(exports.unreadable(records), f"{out_root}/unreadable"),
        "quarantine": sinks.write_snapshot(I.quarantine(classified_records), f"{out_root}/quarantine"),
    }


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload, records by validation outcome."""
    return U.quality_report(classified(spark, folder))


def duplicate_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, valid records repeating a sample within and across uploads."""
    return U.duplicate_report(I.valid_rows(classified(spark, folder)))


def upload_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: local date range and distinct samples per metric."""
    return U.coverage(classified(spark, folder))


def backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads exported long after their data, per patient and export month."""
    return U.backfills(classified(spark, folder))


def source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return U.source_breakdown(samples(spark, folder))


def utc_offset_changes(spark: SparkSession, folder: str) -> DataFrame:
    return G.offset_changes(samples(spark, folder))


# ---------------------------------------------------------------- signals

def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, numeric metric and local day: count, sum, mean, min, max, value."""
    return daily(spark, folder)


def hrv_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return G.hrv_rolling(daily(spark, folder, ("hrv",)))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return G.weekly_trend(daily(spark, folder))


def resting_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    return G.resting_heart_rate(daily(spark, folder, ("resting_hr",)))


def steps_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return G.steps_weekly(daily(spark, folder, ("steps",)))


def sleep_nights(spark: SparkSession, folder: str) -> DataFrame:
    return nights(spark, folder).drop("utc_offset_min")


def sleep_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return G.sleep_consistency(nights(spark, folder))


def sleep_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return G.sleep_weekly(nights(spark, folder))


def recovery_view(spark: SparkSession, folder: str) -> DataFrame:
    return G.recovery_view(daily(spark, folder), nights(spark, folder))


def recovery_band_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return G.recovery_band_weekly(recovery_view(spark, folder))


def alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    return G.alerts(daily(spark, folder), nights(spark, folder), read_table(spark, folder, "alert_rules"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-days where a metric departs from its baseline beyond a rule's ratio."""
    return alert_rows(spark, folder).drop("direction")


def activity_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and month: regularity, fragmentation and amplitude of hourly steps."""
    return R.activity_rhythm(samples(spark, folder, ("steps",)))


# ---------------------------------------------------------------- uploads

def misfiled_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose samples also appear under another patient."""
    return U.misfiled(I.valid_rows(classified(spark, folder)))


def upload_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return U.status_history(read_unique(spark, folder, "upload_events"))


def upload_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return U.failure_report(read_unique(spark, folder, "upload_events"))


def upload_retry_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per failed upload, the patient's next successful upload and the hours between."""
    return U.retry_lag(read_unique(spark, folder, "upload_events"))


def upload_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return U.delivery_lag(classified(spark, folder), read_unique(spark, folder, "upload_events"))


# ---------------------------------------------------------------- incremental maintenance

def split_uploads(
    spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF, metrics: tuple[str, ...] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(existing, new) raw records: uploads first received before ``cutoff`` (or
    never) are existing, the rest form the new batch.

    Records are matched with their uploads once, into the scratch folder that both parts
    are read from. ``metrics`` keeps the record types that carry them.
    """
    received = read_unique(spark, folder, "upload_events").filter(
        (F.col("status") == "received") & F.col("event_at").isNotNull()
    ).groupBy("upload_id").agg(F.min("event_at").alias("_received"))
    is_new = F.coalesce(F.col("_received") >= F.lit(cutoff).cast("timestamp"), F.lit(False))
    records = _records(spark, folder, metrics).join(received, "upload_id", "left")
    marked = sinks.keep(records.withColumn("_is_new", is_new).drop("_received"), "split-uploads")
    return marked.filter(~F.col("_is_new")).drop("_is_new"), marked.filter("_is_new").drop("_is_new")


def merge_samples(existing: DataFrame, batch_records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Upsert a batch of raw records into a samples table: one row per sample,
    the lower upload_id winning. Merging the same batch twice changes nothing.
    ``tasks`` as in ``operators.ingest.by_sample``."""
    columns = [*I.SAMPLE_COLUMNS, "status"]
    incoming = I.classify_records(batch_records).select(*columns)
    return I.ingest_classified(existing.withColumn("status", F.lit(I.VALID)).select(*columns).unionByName(incoming), tasks)


def samples_merge(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    old, new = split_uploads(spark, folder, cutoff, ALL_METRICS)
    tasks = sample_tasks(spark, folder)
    return merge_samples(I.ingest(old, tasks), new, tasks)


def refresh_daily(existing_daily: DataFrame, merged_samples: DataFrame, batch_samples: DataFrame) -> DataFrame:
    """Replace only the daily rows whose (patient, metric, day) the batch touches."""
    touched = G.daily_summary(batch_samples).select("patient_id", "metric", "day").distinct()
    affected = (
        merged_samples.withColumn("day", local_day("start_at", "utc_offset_min"))
        .join(touched, ["patient_id", "metric", "day"], "left_semi")
        .drop("day")
    )
    recomputed = G.daily_summary(affected)
    kept = existing_daily.join(touched, ["patient_id", "metric", "day"], "left_anti")
    return kept.unionByName(recomputed.select(*kept.columns))


def daily_summary_incremental(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """The daily summary brought up to date after a batch of uploads.

    The existing samples are kept in the scratch folder, as both their daily rows and the merge read them.
    """
    old, new = split_uploads(spark, folder, cutoff, I.NUMERIC_METRICS)
    tasks = sample_tasks(spark, folder)
    existing = sinks.keep(I.ingest(old, tasks), "existing-samples")
    merged = merge_samples(existing, new, tasks)
    return refresh_daily(G.daily_summary(existing), merged, I.ingest(new, tasks))


def _alerts_of(samples: DataFrame, rules: DataFrame) -> DataFrame:
    return G.alerts(G.daily_summary(samples), G.sleep_nights(samples), rules)


def _before_and_after(classified_records: DataFrame, new_uploads: DataFrame) -> DataFrame:
    """Samples with the offset that they count under before (``_old``) and after (``_new``) a batch of uploads.

    ``_old`` is null for samples that only the batch has.
    """
    valid = F.col("status") == I.VALID
    marked = classified_records.join(new_uploads.select("upload_id", F.lit(True).alias("_batch")), "upload_id", "left")
    kept = F.struct("upload_id", "utc_offset_min")
    both = marked.groupBy(*I.SAMPLE_KEY).agg(
        F.min(F.when(valid & F.col("_batch").isNull(), kept))["utc_offset_min"].alias("_old"),
        F.min(F.when(valid, kept))["utc_offset_min"].alias("_new"),
    )
    return both.filter(F.col("_new").isNotNull())


def _near_changes(samples: DataFrame) -> DataFrame:
    """Samples that can matter to an alert which the batch changes.

    A changed day moves its own alerts and the baselines of the 28 days after it, which look
    back as far again. Sleep is kept whole, as its intervals merge across days.
    """
    start = F.unix_date(F.to_date("start_at"))
    changed = samples.filter(~F.col("_old").eqNullSafe(F.col("_new"))).groupBy("patient_id", "metric").agg(F.min(start).alias("_first"), F.max(start).alias("_last"))
    margin = G.BASELINE_DAYS + DATE_MARGIN
    near = start.between(F.col("_first") - margin, F.col("_last") + margin)
    return samples.join(changed, ["patient_id", "metric"]).filter(near | (F.col("metric") == "sleep")).drop("_first", "_last")


def alerts_revised(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """What a new batch of uploads changes about the alerts: late data shifts past values and baselines.

    Records are read and parsed once; both states of the alerts come from the samples around
    what the batch changes, kept in the scratch folder. All other alerts stay.
    """
    received = read_unique(spark, folder, "upload_events").filter((F.col("status") == "received") & F.col("event_at").isNotNull())
    new_uploads = received.groupBy("upload_id").agg(F.min("event_at").alias("_received")).filter(F.col("_received") >= F.lit(cutoff).cast("timestamp"))
    staged = scratch_path(spark, "revised-samples")
    _before_and_after(I.classify_records(_records(spark, folder, ALL_METRICS)), new_uploads).write.parquet(staged)
    samples = _near_changes(spark.read.parquet(staged))
    rules = read_table(spark, folder, "alert_rules")
    before = samples.filter(F.col("_old").isNotNull()).withColumn("utc_offset_min", F.col("_old"))
    return G.alert_changes(_alerts_of(before, rules), _alerts_of(samples.withColumn("utc_offset_min", F.col("_new")), rules))


def update_alerts(spark: SparkSession, batch_records: DataFrame, samples_path: str, rules: DataFrame,
                  alerts_root: str, revised_log: str) -> DataFrame | None:
    """Bring the stored alerts up to date after a batch of uploads was merged into the samples table.

    Uploads listed in ``revised_log`` are skipped; None if all are. The alerts of the
    batch's patients are computed anew from the samples table and compared with the stored
    ones, the next version of the alerts table is written, and then the uploads are logged.
    A stop in between is repaired by the rerun, which finds no further change. Returns the
    changes.
    """
    if sinks.path_exists(spark, revised_log):
        done = spark.read.parquet(revised_log).select("upload_id")
        batch_records = batch_records.join(done, "upload_id", "left_anti")
    uploads = batch_records.select("upload_id", "patient_id").distinct()
    if uploads.isEmpty():
        return None
    patients = uploads.select("patient_id").distinct()
    stored = sinks.read_snapshot(spark, alerts_root)
    current = spark.read.parquet(samples_path).join(patients, "patient_id", "left_semi")
    changes = G.alert_changes(stored.join(patients, "patient_id", "left_semi"), _alerts_of(current, rules))
    sinks.use_checkpoints(spark)
    changes = changes.checkpoint(eager=True)
    sinks.write_snapshot(G.apply_alert_changes(stored, changes), alerts_root)
    sinks.append(uploads.select("upload_id").distinct(), revised_log)
    return changes


# ---------------------------------------------------------------- tables kept current

DAILY_KEY = ["patient_id", "metric", "day"]


def write_daily(spark: SparkSession, folder: str, daily_path: str) -> None:
    """Persist the daily summaries for downstream jobs (see ``save_daily``)."""
    save_daily(daily(spark, folder), daily_path)


def save_daily(daily_rows: DataFrame, daily_path: str) -> None:
    """Write daily summaries partitioned by month of day.

    Downstream jobs read the table (``read_daily``) instead of parsing raw
    records again; monthly partitions let an incremental refresh rewrite only
    the months a batch of uploads touches.
    """
    table = daily_rows.withColumn("month", month_start("day"))
    table.write.mode("overwrite").partitionBy("month").parquet(daily_path)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).drop("month")


def months_in(rows: DataFrame) -> list[date]:
    """Distinct values of ``month``: one per calendar month at most, so they fit a
    filter that prunes a table's partitions."""
    return [row.month for row in rows.select("month").distinct().collect()]


def merge_uploads(spark: SparkSession, batch_records: DataFrame, samples_path: str, merged_log: str) -> DataFrame:
    """Merge a batch of raw records into the month-partitioned samples table in place.

    Uploads already listed in ``merged_log`` are skipped, so a rerun after a
    stop does not merge them again. Only the months the batch has samples in
    are read, deduplicated against the batch and rewritten; other months are
    left as they are. Merging is idempotent, so a stop between rewriting the
    months and logging the uploads is repaired by the rerun. Returns the
    batch's own samples (before merging), which name the daily rows to refresh.
    """
    if sinks.path_exists(spark, merged_log):
        done = spark.read.parquet(merged_log).select("upload_id")
        batch_records = batch_records.join(done, "upload_id", "left_anti")
    sinks.use_checkpoints(spark)
    batch_records = batch_records.checkpoint(eager=True)
    incoming = I.with_month(I.ingest(batch_records))
    merged = incoming
    if sinks.path_exists(spark, samples_path):
        current = spark.read.parquet(samples_path).filter(F.col("month").isin(months_in(incoming)))
        merged = I.with_month(I.dedupe_samples(
            current.select(*I.SAMPLE_COLUMNS).unionByName(incoming.select(*I.SAMPLE_COLUMNS))
        ))
    sinks.replace_partitions(merged, samples_path, ["month"])
    sinks.append(
        batch_records.select("upload_id").distinct().withColumn("merged_at", F.current_timestamp()), merged_log
    )
    return incoming.drop("month")


def refresh_daily_table(spark: SparkSession, daily_path: str, samples_path: str, batch_samples: DataFrame) -> None:
    """Recompute the daily rows a batch of samples touches, from the merged
    samples table, and rewrite only the months holding them."""
    touched = G.daily_summary(batch_samples).select(*DAILY_KEY).distinct()
    touched_months = months_in(touched.select(month_start("day").alias("month")))
    # Samples are partitioned by UTC month of start_at, which is at most one
    # month away from the local day's month.
    sample_months = {(m + timedelta(days=shift)).replace(day=1) for m in touched_months for shift in (-1, 0, 31)}
    affected = (
        spark.read.parquet(samples_path).filter(F.col("month").isin(list(sample_months)))
        .withColumn("day", local_day("start_at", "utc_offset_min"))
        .join(touched, DAILY_KEY, "left_semi")
        .drop("day", "month")
    )
    recomputed = G.daily_summary(affected).withColumn("month", month_start("day"))
    kept = (
        spark.read.parquet(daily_path).filter(F.col("month").isin(touched_months))
        .join(touched, DAILY_KEY, "left_anti")
    )
    sinks.replace_partitions(kept.unionByName(recomputed.select(*kept.columns)), daily_path, ["month"])


def write_samples(spark: SparkSession, records: DataFrame, samples_path: str) -> None:
    """Create the month-partitioned samples table from raw records."""
    I.with_month(I.ingest(records)).write.mode("overwrite").partitionBy("month").parquet(samples_path)


def steps_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Daily steps per patient without counting twice what phone and watch recorded at the same time."""
    return P.steps_counted_once(samples(spark, folder, ("steps",)))


def signal_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each patient's HRV, resting heart rate, steps or sleep settled at a lasting new level."""
    return S.signal_shifts(G.metric_values(daily(spark, folder), nights(spark, folder)))
