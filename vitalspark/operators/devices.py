"""Patients whose dashboards were opened on shared devices, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import scratch_path


def connected(links: DataFrame) -> DataFrame:
    """``member`` and ``least``: the lowest name that each name can be reached from over any number of links.

    ``links`` has two columns of names, ``a`` and ``b``; names linked with themselves alone are
    left out. Each round points all higher neighbours of a name, then all its lower ones, at
    the lowest, so long chains shrink quickly. It ends once a round changes nothing. Rounds
    are written to the shared checkpoint folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "connected")

    def kept(df: DataFrame, turn: int) -> DataFrame:
        df.filter("high > low").distinct().write.parquet(f"{folder}/{turn}")
        return spark.read.schema("high string, low string").parquet(f"{folder}/{turn}")

    edges, turn = kept(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")), 0), 0
    while True:
        # Higher neighbours of every name move to the lowest name around it (itself included).
        lowest = edges.select(F.col("high").alias("name"), F.col("low").alias("near")).unionAll(
            edges.select(F.col("low").alias("name"), F.col("low").alias("near"))
        ).groupBy("name").agg(F.min("near").alias("lowest"))
        risen = edges.join(lowest, edges["low"] == lowest["name"]).select("high", F.col("lowest").alias("low"))
        risen = risen.filter("high > low").distinct()
        # Then each name's lower neighbours, and the name itself, move to the lowest of them.
        floor = risen.groupBy("high").agg(F.min("low").alias("floor"))
        sunk = risen.join(floor, "high").select(F.col("low").alias("high"), F.col("floor").alias("low"))
        turn += 1
        after = kept(sunk.unionAll(floor.select("high", F.col("floor").alias("low"))), turn)
        if edges.exceptAll(after).isEmpty() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("high").alias("member"), F.col("low").alias("least"))
        edges = after


def shared_device_groups(opened: DataFrame) -> DataFrame:
    """Each patient in a group of two or more, with the group's size, devices and shared devices.

    ``opened`` has a row (``device_id``, ``patient_id``) for each dashboard opened; repeats
    change nothing. Patients of one device are all linked with its lowest patient, never
    pair by pair, so a device in a clinic's waiting room adds one link per patient.
    """
    spark = opened.sparkSession
    path = scratch_path(spark, "opened")
    opened.select("device_id", "patient_id").distinct().write.parquet(path)
    opened = spark.read.schema("device_id string, patient_id string").parquet(path)
    devices = opened.groupBy("device_id").agg(F.min("patient_id").alias("lowest"), F.count("*").alias("patients"))
    links = opened.join(devices.filter("patients > 1"), "device_id").select(F.col("patient_id").alias("a"), F.col("lowest").alias("b"))
    groups = connected(links)
    groups = groups.unionAll(groups.select(F.col("least").alias("member"), "least").distinct())
    members = groups.groupBy("least").agg(F.count("*").alias("patients"))
    # A device's patients are all in one group, that of its lowest patient.
    used = devices.join(groups, devices["lowest"] == groups["member"]).groupBy("least").agg(
        F.count("*").alias("devices"), F.count_if(F.col("patients") > 1).alias("shared_devices")
    )
    return groups.join(members, "least").join(used, "least").select(
        F.col("member").alias("patient_id"), F.col("least").alias("group_id"), "patients", "devices", "shared_devices"
    )
