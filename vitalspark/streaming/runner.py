"""Starting stream jobs: append to a file table, or handle each micro-batch.

Every job keeps its progress in a checkpoint folder given by the caller (a
shared file system on a cluster). Appends go through Spark's file sink, whose
commit log makes each micro-batch visible exactly once even when a batch is
retried after an executor or driver loss. State is kept in RocksDB on the
workers' disks, so it may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalspark.sources.sinks import _fs


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB; others are left as they are."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def inclusive(lateness: str) -> str:
    """A watermark delay that still admits rows exactly ``lateness`` behind the newest.

    Spark counts a row at the watermark itself as late.
    """
    return f"{lateness} 1 millisecond"


def trigger_options(available_now: bool, interval: str | None) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "1 minute"}


def append_to_table(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    name: str | None = None,
    partition_by: list[str] | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; each row is written once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
    )
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    name: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
    )
    if name:
        writer = writer.queryName(name)
    with state_on_disk(stream.sparkSession):
        return writer.start()
