"""Baseline alerts over health records read as a stream, from days that are over.

``streaming.days`` keeps daily summaries that late records revise; here a day counts once.

Records are classified with the batch ingestion rules (a row-level projection,
so it runs unchanged on a stream). Valid numeric samples are grouped by
patient, metric and local day with an event-time watermark on the local start
time: a day is emitted once, when the watermark (latest local start seen minus
the allowed delay) passes its end, and rows for a day already emitted are
dropped and counted by Spark as late. Repeated samples collapse because the
day's state is the set of distinct samples; the state of a day lives only until
it is emitted.

Alerts consume the finished days: each micro-batch appends its days to a daily
history table and compares them with the patient's own baseline over the 28
previous days read back from that history (only the months the batch's days
can reach are scanned).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.times import month_start, shift_minutes
from vitalspark.operators.ingest import NUMERIC_METRICS, classify_records, valid_rows
from vitalspark.operators.signals import BASELINE_DAYS, with_baseline, with_broken_rules
from vitalspark.streaming.runner import each_batch

ALLOWED_DELAY = "2 days"
DAILY_COLUMNS = ["patient_id", "metric", "day", "n", "total", "mean_value", "min_value", "max_value", "value"]
ALERT_COLUMNS = ["patient_id", "day", "rule_id", "metric", "value", "baseline", "ratio_observed"]
ALERT_SCHEMA = (
    "patient_id string, day date, rule_id string, metric string, value double, baseline double, "
    "ratio_observed double"
)


def finished_days(records: DataFrame, delay: str = ALLOWED_DELAY) -> DataFrame:
    """Streaming daily summaries, one row per (patient_id, metric, day) once the day is over."""
    samples = (
        valid_rows(classify_records(records))
        .filter(F.col("metric").isin(*NUMERIC_METRICS))
        .withColumn("local_start", shift_minutes("start_at", "utc_offset_min"))
        .withWatermark("local_start", delay)
    )
    days = samples.groupBy("patient_id", "metric", F.window("local_start", "1 day").alias("w")).agg(
        F.collect_set(F.struct("source", "start_at", "end_at", "value")).alias("samples")
    )
    values = F.transform("samples", lambda s: s["value"])
    n = F.size("samples").cast("long")
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    summary = days.select(
        "patient_id", "metric", F.to_date("w.start").alias("day"),
        n.alias("n"), total.alias("total"), (total / n).alias("mean_value"),
        F.array_min(values).alias("min_value"), F.array_max(values).alias("max_value"),
    )
    return summary.withColumn(
        "value", F.when(F.col("metric") == "steps", F.col("total")).otherwise(F.col("mean_value"))
    )


def alerts_for_days(new_days: DataFrame, history: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts among ``new_days``, with baselines from ``history`` (which includes them)."""
    keys = new_days.select("patient_id", "metric").distinct()
    lo = new_days.agg(F.min("day")).first()[0]
    if lo is None:
        return new_days.sparkSession.createDataFrame([], ALERT_SCHEMA)
    reach = history.filter(
        (F.col("month") >= month_start(F.lit(lo - timedelta(days=BASELINE_DAYS))))
        & (F.col("day") >= F.lit(lo - timedelta(days=BASELINE_DAYS)))
    ).join(keys, ["patient_id", "metric"], "left_semi")
    values = with_baseline(
        reach.select("patient_id", "metric", "day", "value").dropDuplicates(["patient_id", "metric", "day"]),
        keys=("patient_id", "metric"),
    )
    fresh = values.join(new_days.select("patient_id", "metric", "day"), ["patient_id", "metric", "day"], "left_semi")
    return with_broken_rules(fresh, rules).select(*ALERT_COLUMNS)


def raise_alerts(
    records: DataFrame, rules: DataFrame, history_path: str, alerts_path: str, checkpoint: str,
    *, delay: str = ALLOWED_DELAY, available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that writes finished days and the alerts they raise.

    Both tables are written under a ``batch_id`` partition with dynamic
    overwrite, so a retried micro-batch replaces its own output and nothing else.
    """
    spark = records.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        days = batch.withColumn("month", month_start("day")).withColumn("batch_id", F.lit(batch_id))
        (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(history_path))
        history = spark.read.parquet(history_path)
        new_days = history.filter(F.col("batch_id") == batch_id)
        alerts = alerts_for_days(new_days, history, rules).withColumn("batch_id", F.lit(batch_id))
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(alerts_path))

    return each_batch(
        finished_days(records, delay), handle, checkpoint, name="alerts",
        available_now=available_now, interval=interval,
    )
