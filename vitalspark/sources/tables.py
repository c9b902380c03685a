"""Reading the project's tables from a folder of ``<table>.parquet`` datasets.

Reads are lazy and schema-on-read from Parquet footers, so projections and
filters of each job reach the scan (``ReadSchema``/``PushedFilters``).
Deduplicating helpers apply each table's documented key: rows equal in that
key are copies of one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.session import use_utc

# Key whose equal rows are copies, per table (None: drop exact repeats).
COPY_KEYS = {
    "upload_events": ["seq"],
    "enroll_requests": ["request_id"],
    "code_requests": ["request_id"],
    "redeem_attempts": ["attempt_id"],
    "session_snapshots": ["store_id", "device_id"],
    "code_changes": ["change_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Wall-clock timestamps (TIMESTAMP_NTZ) read as UTC instants."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with its timestamps as UTC instants (session time zone set to UTC)."""
    use_utc(spark)
    return as_instants(spark.read.parquet(table_path(folder, name)))


def read_unique(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with its copies collapsed to one row per key.

    ``dropDuplicates`` on the key is a partial aggregate: copies collapse on
    the map side before any shuffle.
    """
    df = read_table(spark, folder, name)
    key = COPY_KEYS.get(name)
    return df.dropDuplicates(key) if key else df.dropDuplicates()


def changes(spark: SparkSession, folder: str, op: str) -> DataFrame:
    """Clinician change requests of one kind (revoke, sign_out or purge)."""
    return read_unique(spark, folder, "code_changes").filter(F.col("op") == op)
