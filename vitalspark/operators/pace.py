"""Steps that phone and watch recorded at the same time, counted once.

Each sample's steps are spread evenly over its time. At any instant only the source with
the highest pace counts, so a day's steps are the area under the highest pace.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.shipping import ship_by_value
from vitalspark.functions.times import local_day

_DAY = ["patient_id", "day"]
_SCHEMA = "patient_id string, day date, steps double"


class _Day:
    """One patient's day while its samples start and end in order of time."""

    def __init__(self) -> None:
        self.steps, self.at = 0.0, None
        self.running: dict[str | None, list] = {}
        self.paces: list[tuple] = []

    def move(self, at: int, source: str | None, change: float, starts: int) -> None:
        """Counts the steps up to ``at`` and changes the source's pace there."""
        # The heap keeps paces that have changed since; they are dropped once they reach its top.
        while self.paces and self.running.get(self.paces[0][1], (None,))[0] != -self.paces[0][0]:
            heapq.heappop(self.paces)
        if self.paces:
            self.steps += -self.paces[0][0] * (at - self.at)
        self.at = at
        pace, samples = self.running.get(source, (0.0, 0))
        if samples + starts:
            self.running[source] = [pace + change, samples + starts]
            heapq.heappush(self.paces, (-pace - change, source))
        else:
            self.running.pop(source, None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps of each day whose rows follow each other in order of time, across batches."""
    key, state = None, None
    for batch in batches:
        done = []
        for patient, day, at, source, change, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (patient, day) != key:
                if key is not None:
                    done.append((*key, state.steps))
                key, state = (patient, day), _Day()
            state.move(at, source, change, starts)
        yield _rows(done)
    if key is not None:
        yield _rows([(*key, state.steps)])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.date32()), pa.array(columns[2], pa.float64())],
        names=["patient_id", "day", "steps"],
    )


def steps_counted_once(samples: DataFrame) -> DataFrame:
    """Per patient and local day: ``steps`` without double counting, ``all_steps`` and the number of ``sources``.

    A sample belongs whole to the day it starts on. Samples without a length count in
    full, negative ones not at all; a missing source is a source of its own. Only days
    with more than one source are swept in order of time: with a single source both
    sums are the same. A task streams through its days and holds one source's pace each.
    """
    steps = samples.filter((F.col("metric") == "steps") & (F.col("value") >= 0)).select(
        "patient_id", local_day("start_at", "utc_offset_min").alias("day"), "value",
        F.concat(F.lit("="), "source").alias("source"),
        F.unix_micros("start_at").alias("start"), F.unix_micros("end_at").alias("end"),
    )
    steps = steps.withColumn("source", F.coalesce("source", F.lit("")))
    by_source = steps.groupBy(*_DAY, "source").agg(
        F.sum("value").alias("all_steps"), F.sum(F.when(F.col("start") == F.col("end"), F.col("value"))).alias("instant")
    )
    totals = by_source.groupBy(*_DAY).agg(
        F.sum("all_steps").alias("all_steps"), F.coalesce(F.sum("instant"), F.lit(0.0)).alias("instant"),
        F.count("*").cast("int").alias("sources"),
    )
    pace = F.col("value") / (F.col("end") - F.col("start"))
    changes = (
        steps.filter("end > start").join(totals.filter("sources > 1").select(*_DAY), _DAY, "left_semi")
        .select(*_DAY, "source", F.explode(F.array(
            F.struct(F.col("start").alias("at"), pace.alias("change"), F.lit(1).alias("starts")),
            F.struct(F.col("end").alias("at"), (-pace).alias("change"), F.lit(-1).alias("starts")),
        )).alias("c"))
        .select(*_DAY, "c.at", "source", "c.change", "c.starts")
    )
    ship_by_value(__name__)
    # Ends come before starts at the same instant, so a source's pace starts afresh from zero.
    ordered = changes.repartition(*_DAY).sortWithinPartitions(*_DAY, "at", "starts")
    swept = ordered.mapInArrow(_sweep, _SCHEMA)
    return totals.join(swept, _DAY, "left").select(
        *_DAY,
        F.when(F.col("sources") == 1, F.col("all_steps")).otherwise(F.coalesce("steps", F.lit(0.0)) + F.col("instant")).alias("steps"),
        "all_steps", "sources",
    )
