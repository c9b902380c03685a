"""Raw health export records to typed, deduplicated biosignal samples.

Each raw record is classified once (``classify_records``); every health job
starts from that classification, so validity rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vitalspark.functions.numbers import is_plain_decimal
from vitalspark.functions.times import (
    export_instant,
    export_offset_minutes,
    local_day,
    month_start,
)

# Record types that carry the four biosignals, and the metric each becomes.
METRIC_OF_RECORD_TYPE = {
    "HKQuantityTypeIdentifierHeartRateVariabilitySDNN": "hrv",
    "HKQuantityTypeIdentifierRestingHeartRate": "resting_hr",
    "HKQuantityTypeIdentifierStepCount": "steps",
    "HKCategoryTypeIdentifierSleepAnalysis": "sleep",
}
NUMERIC_METRICS = ("hrv", "resting_hr", "steps")

# Sleep analysis values (after the HKCategoryValueSleepAnalysis prefix) and their category.
SLEEP_VALUE_PREFIX = "HKCategoryValueSleepAnalysis"
SLEEP_CATEGORY_OF_VALUE = {
    "AsleepCore": "asleep",
    "AsleepDeep": "asleep",
    "AsleepREM": "asleep",
    "AsleepUnspecified": "asleep",
    "Asleep": "asleep",
    "InBed": "in_bed",
    "Awake": "awake",
}

VALID, SKIPPED, BAD_DATE, BAD_ORDER, BAD_VALUE = "valid", "skipped", "bad_date", "bad_order", "bad_value"
REJECT_REASONS = (BAD_DATE, BAD_ORDER, BAD_VALUE)

SAMPLE_KEY = ["patient_id", "metric", "source", "start_at", "end_at", "value", "category"]
SAMPLE_COLUMNS = [
    "patient_id", "upload_id", "source", "metric", "start_at", "end_at",
    "utc_offset_min", "value", "category",
]


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.element_at(m, key)


def _sleep_category(value: Column) -> Column:
    name = F.when(value.startswith(SLEEP_VALUE_PREFIX),
                  F.substring(value, len(SLEEP_VALUE_PREFIX) + 1, 1 << 16))
    return _lookup(SLEEP_CATEGORY_OF_VALUE, name)


def classify_records(records: DataFrame) -> DataFrame:
    """One row per raw record with its outcome: valid, skipped (unknown type),
    bad_date, bad_order or bad_value, plus the typed sample fields."""
    metric = _lookup(METRIC_OF_RECORD_TYPE, F.col("record_type"))
    start_at = export_instant("start_date")
    end_at = export_instant("end_date")
    category = _sleep_category(F.col("value"))
    numeric_ok = is_plain_decimal("value")
    value_ok = F.when(metric == "sleep", category.isNotNull()).otherwise(numeric_ok)
    status = (
        F.when(metric.isNull(), F.lit(SKIPPED))
        .when(start_at.isNull() | end_at.isNull(), F.lit(BAD_DATE))
        .when(end_at < start_at, F.lit(BAD_ORDER))
        .when(~value_ok, F.lit(BAD_VALUE))
        .otherwise(F.lit(VALID))
    )
    return records.select(
        "upload_id", "patient_id", "record_type", "start_date", "end_date", "export_date",
        F.col("value").alias("raw_value"),
        F.col("source_name").alias("source"),
        metric.alias("metric"),
        start_at.alias("start_at"),
        end_at.alias("end_at"),
        export_offset_minutes("start_date").alias("utc_offset_min"),
        F.when(metric != "sleep", F.col("value").try_cast("double")).alias("value"),
        F.when(metric == "sleep", category).alias("category"),
        export_instant("export_date").alias("exported_at"),
        status.alias("status"),
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Valid records before deduplication, each with its own upload."""
    return classified.filter(F.col("status") == VALID).select(*SAMPLE_COLUMNS, "exported_at")


def by_sample(rows: DataFrame, tasks: int | None = None) -> GroupedData:
    """Rows grouped by the sample they hold, dealt out by patient and UTC day first.

    Few rows repeat a sample, so sorting each split before the shuffle would save little
    and hold the whole split in memory. Rows of a day stay side by side, which packs well,
    and a patient with many rows spreads over many tasks. Rows without a start spread by
    what else tells samples apart. A task sorts all its rows, so callers with large tables
    pass the number of ``tasks``; without it Spark's settings decide.
    """
    place = F.coalesce(F.unix_date(F.to_date("start_at")), F.hash("end_at", "source"))
    number = [tasks] if tasks else []
    return rows.withColumn("_place", place).repartition(*number, "patient_id", "_place").groupBy(*SAMPLE_KEY, "_place")


def dedupe_samples(rows: DataFrame) -> DataFrame:
    """One row per distinct sample, kept under its lowest upload_id (binary order)."""
    kept = by_sample(rows).agg(
        F.min(F.struct("upload_id", "utc_offset_min")).alias("_kept")
    )
    return kept.select(
        "patient_id", F.col("_kept.upload_id").alias("upload_id"), "source", "metric",
        "start_at", "end_at", F.col("_kept.utc_offset_min").alias("utc_offset_min"),
        "value", "category",
    )


def ingest_classified(classified: DataFrame, tasks: int | None = None) -> DataFrame:
    """``dedupe_samples(valid_rows(classified))`` with the record text parsed once.

    Filtering on ``status`` first lets Spark push the filter below the parsing
    projection and parse every date twice. Instead all classified rows are
    grouped by the sample key and a group is kept when it holds a valid row.
    An invalid record may share a key with a valid one (``4e1`` reads as 40 but is
    no plain decimal); only valid records decide whether a group is kept and
    under which upload, so the kept groups are the deduplicated valid samples.
    ``tasks`` as in ``by_sample``.
    """
    kept = by_sample(classified.select(*SAMPLE_COLUMNS, "status"), tasks).agg(
        F.min(F.when(F.col("status") == VALID, F.struct("upload_id", "utc_offset_min"))).alias("_kept")
    )
    return kept.filter(F.col("_kept").isNotNull()).select(
        "patient_id", F.col("_kept.upload_id").alias("upload_id"), "source", "metric",
        "start_at", "end_at", F.col("_kept.utc_offset_min").alias("utc_offset_min"),
        "value", "category",
    )


def ingest(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed, deduplicated samples from raw records; ``tasks`` as in ``by_sample``."""
    return ingest_classified(classify_records(records), tasks)


def quarantine(classified: DataFrame) -> DataFrame:
    """Known records that failed validation, with the reason and their upload."""
    return classified.filter(F.col("status").isin(*REJECT_REASONS)).select(
        "upload_id", "patient_id", "record_type", "start_date", "end_date",
        F.col("raw_value").alias("value"), F.col("status").alias("reason"),
    )


def invalid_uploads(classified: DataFrame) -> DataFrame:
    """Uploads whose every row failed validation."""
    return (
        classified.groupBy("upload_id", "patient_id")
        .agg(F.count("*").alias("rows"),
             F.count_if(F.col("status").isin(*REJECT_REASONS)).alias("invalid"))
        .filter(F.col("rows") == F.col("invalid"))
    )


def with_local_day(samples: DataFrame) -> DataFrame:
    return samples.withColumn("day", local_day("start_at", "utc_offset_min"))


def with_month(samples: DataFrame) -> DataFrame:
    """Partition column for the samples table: first day of the UTC month of start_at."""
    return samples.withColumn("month", month_start(F.to_date("start_at")))
