"""Keyed tables that a stream keeps current by appending what changes.

Each micro-batch writes its rows to a folder of its own, whatever it touches, so its cost follows
the batch and not the table. Readers take the newest row of each key. Now and then the rows are
merged into a new base, from which readers start. A repeated micro-batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.sources.sinks import _fs

#: Micro-batches after which a new base is written.
MERGE_EVERY = 64
BATCH = "__batch"


def committed(spark: SparkSession, folder: str) -> list[int]:
    """Micro-batches whose folders are complete."""
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    paths = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith(f"{BATCH}=")]
    return sorted(int(p.getName().split("=")[1]) for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _folder(path: str, kind: str, batch: int) -> str:
    return f"{path.rstrip('/')}/{kind}/{BATCH}={batch}"


def _newest(spark: SparkSession, path: str, key: list[str], until: int | None = None) -> DataFrame | None:
    """The newest row of each key, with its micro-batch; None before the first."""
    root = path.rstrip("/")
    bases = [b for b in committed(spark, f"{root}/base") if until is None or b < until]
    since = bases[-1] if bases else -1
    changes = [b for b in committed(spark, f"{root}/changes") if b > since and (until is None or b <= until)]
    folders = [_folder(path, "base", since)] * bool(bases) + [_folder(path, "changes", b) for b in changes]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{root}/changes").parquet(*folders[bool(bases):]) if changes else None
    if bases:
        base = spark.read.parquet(folders[0]).withColumn(BATCH, F.lit(since))
        rows = base if rows is None else base.unionByName(rows)
    values = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
    return newest.select(*key, "newest.*")


def write_changes(batch: DataFrame, path: str, key: list[str], batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Append a micro-batch, with one row for each key that it changes.

    A table belongs to one stream and its checkpoint, which number the micro-batches. Merged folders
    stay until they are removed by hand.
    """
    batch.write.mode("overwrite").parquet(_folder(path, "changes", batch_id))
    if (batch_id + 1) % merge_every == 0:
        merged = _newest(batch.sparkSession, path, key, until=batch_id)
        merged.drop(BATCH).write.mode("overwrite").parquet(_folder(path, "base", batch_id))


def read_changes(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The table as the last complete micro-batch left it."""
    newest = _newest(spark, path, key)
    if newest is None:
        raise FileNotFoundError(f"no complete micro-batch under {path}")
    return newest.drop(BATCH)
