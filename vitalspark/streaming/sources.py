"""Reading a folder of Parquet files as a stream.

New files are picked up oldest first (by modification time), at most
``files_per_batch`` per micro-batch, so a backlog is worked off in bounded
batches instead of one huge one. Wall-clock timestamps are read as UTC
instants, as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark.session import use_utc
from vitalspark.sources.tables import as_instants


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``.

    Without a ``schema`` the schema of the files already there is used (a
    footer read); streams over an empty folder need one. Without a limit of
    ``files_per_batch`` all files that are there form one micro-batch.
    """
    use_utc(spark)
    if schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_instants(reader.parquet(folder))
