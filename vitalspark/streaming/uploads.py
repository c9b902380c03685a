"""Latest status per upload, kept current over the upload event log stream.

A streaming aggregation per upload_id holds, for each upload, the status and
patient of its highest seq, the set of distinct seq values (so repeated events
count once whatever order they arrive in) and the earliest event time. Each
micro-batch appends the uploads that it changes, and readers take the newest
row of each, so a small batch costs little however large the table is.

The aggregation state has one small entry per upload; on a cluster use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) so it
lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.streaming.changes import read_changes, write_changes
from vitalspark.streaming.runner import each_batch

STATUS_COLUMNS = ["upload_id", "patient_id", "status", "n_events", "first_event_at"]


def upload_status(events: DataFrame) -> DataFrame:
    """Per upload: latest status and patient, distinct events, first event time."""
    return events.groupBy("upload_id").agg(
        F.max_by("patient_id", "seq").alias("patient_id"),
        F.max_by("status", "seq").alias("status"),
        F.size(F.collect_set("seq")).cast("long").alias("n_events"),
        F.min("event_at").alias("first_event_at"),
    )


def keep_status_table(
    events: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the status table at ``table_path`` current; read it with ``read_status_table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, ["upload_id"], batch_id)

    return each_batch(
        upload_status(events), write, checkpoint, output_mode="update",
        name="upload_status", available_now=available_now, interval=interval,
    )


def read_status_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_changes(spark, table_path, ["upload_id"]).select(*STATUS_COLUMNS)
