"""Writing tables: versioned snapshots switched atomically, appends and quarantines.

A snapshot table is a folder of versions ``v00000001``, ``v00000002``, ...; a
version becomes current only when Spark's committer has written its
``_SUCCESS`` marker, so readers never see a half-written table, and the
previous version stays readable until the next one commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.session import checkpoint_root, scratch_path

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for st in fs.listStatus(jroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _SUCCESS)):
                out.append(int(name[1:]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v{versions[-1]:08d}" if versions else None


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None, kind: str = "parquet") -> str:
    """Write ``df`` as the next version of the snapshot table at ``root``; returns its path."""
    spark = df.sparkSession
    fs, jroot, jvm = _fs(spark, root)
    existing = [int(st.getPath().getName()[1:]) for st in (fs.listStatus(jroot) if fs.exists(jroot) else [])
                if st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()]
    path = f"{root.rstrip('/')}/v{(max(existing) + 1 if existing else 1):08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(kind).save(path)
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new place in the scratch folder: computed once, however often it is read."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Partitions ``df`` does not touch keep their files (dynamic partition
    overwrite). ``df`` is checkpointed to the shared checkpoint folder first,
    because it is usually computed from the very partitions it replaces.
    """
    use_checkpoints(df.sparkSession)
    staged = df.checkpoint(eager=True)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def use_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the session's shared checkpoint folder."""
    checkpoint_root(spark)
