"""Daily summaries kept right while records arrive in any order, however late.

The stream's state holds the distinct samples of each patient and UTC day, each with the upload
that it counts under (the lowest, as in the batch ingestion, whose offset decides on the local
day). A sample that comes again changes nothing; one that arrives months late revises its day. The
state has one entry for each patient and UTC day, spread over buckets, and lives in the RocksDB
store on the workers' disks. Samples of a UTC day fall on up to three local days, so the stream
writes each UTC day's share of a local day, and readers add up the few shares.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from vitalspark.functions.shipping import ship_by_value
from vitalspark.functions.times import local_day
from vitalspark.operators.ingest import NUMERIC_METRICS, classify_records, valid_rows
from vitalspark.streaming.changes import read_changes, write_changes
from vitalspark.streaming.runner import each_batch

#: Groups that patients' days are dealt to. A task holds what one group receives in a micro-batch.
BUCKETS = 2048
SHARE_KEY = ["patient_id", "metric", "utc_day", "day"]
SHARE_SCHEMA = "patient_id string, utc_day int, metric string, day int, n long, total double, min_value double, max_value double"
SHARE_COLUMNS = [column.split()[0] for column in SHARE_SCHEMA.split(", ")]
#: A sample, then the upload and the local day that it counts under.
SAMPLE = ["metric", "source", "start_us", "end_us", "value", "upload_id", "day"]


class DaySamples(StatefulProcessor):
    """Distinct samples by patient and UTC day, as a JSON list of ``[metric, source, start, end, value, upload, day]``."""

    def init(self, handle) -> None:
        self.days = handle.getMapState("days", "patient_id string, utc_day int", "samples string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # A day's samples may lie in many pieces; its entry is read and written once for all of them.
        places: dict[tuple[str, int], list[list]] = {}
        for piece in rows:
            columns = [piece[c].astype(object).where(piece[c].notna(), None).tolist() for c in ("patient_id", "utc_day", *SAMPLE)]
            for patient, utc_day, *sample in zip(*columns, strict=True):
                places.setdefault((patient, int(utc_day)), []).append(sample)
        any_known = self.days.exists()
        shares: dict[tuple, tuple] = {}
        for place, samples in places.items():
            shares.update(self._add(place, samples, self.days.getValue(place) if any_known else None))
        if shares:
            yield pd.DataFrame([(*k, *v) for k, v in shares.items()], columns=SHARE_COLUMNS)

    def _add(self, place: tuple[str, int], arrived: list[list], stored: tuple | None) -> dict[tuple, tuple]:
        """Adds samples to a day's stored ones and returns what its shares of local days are now; nothing if all were known."""
        known = {tuple(s[:-2]): tuple(s[-2:]) for s in json.loads(stored[0])} if stored else {}
        shares = {(*place, sample[0], day): (0, 0.0, None, None) for sample, (_, day) in known.items()}
        changed = False
        for *sample, upload, day in arrived:
            kept = known.get(tuple(sample))
            if kept is None or (upload.encode(), day) < (kept[0].encode(), kept[1]):
                known[tuple(sample)] = (upload, day)
                changed = True
        if not changed:
            return {}
        self.days.updateValue(place, (json.dumps([(*sample, *kept) for sample, kept in known.items()]),))
        values: dict[tuple, list[float]] = {}
        for sample, (_, day) in known.items():
            values.setdefault((*place, sample[0], day), []).append(sample[-1])
        return shares | {share: (len(v), math.fsum(v), min(v), max(v)) for share, v in values.items()}

    def close(self) -> None:
        pass


def day_shares(records: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """What each UTC day of a patient adds to the local days, for the UTC days that new records touch.

    ``n`` is 0 where samples moved to another local day.
    """
    utc_day = F.unix_date(F.to_date("start_at"))
    samples = valid_rows(classify_records(records)).filter(F.col("metric").isin(*NUMERIC_METRICS)).select(
        "patient_id", "upload_id", "metric", "source", "value", utc_day.alias("utc_day"),
        F.unix_micros("start_at").alias("start_us"), F.unix_micros("end_at").alias("end_us"),
        F.unix_date(local_day("start_at", "utc_offset_min")).alias("day"),
        F.pmod(F.xxhash64("patient_id", utc_day), F.lit(buckets)).alias("bucket"),
    )
    return samples.groupBy("bucket").transformWithStateInPandas(DaySamples(), SHARE_SCHEMA, "Update", "None")


def keep_daily_table(
    records: DataFrame, table_path: str, checkpoint: str, *, buckets: int = BUCKETS,
    available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the daily table at ``table_path`` current; read it with ``read_daily_table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, SHARE_KEY, batch_id)

    return each_batch(
        day_shares(records, buckets), write, checkpoint, output_mode="update",
        name="daily_summary", available_now=available_now, interval=interval,
    )


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Daily summaries of all records that have arrived, as ``operators.signals.daily_summary`` gives them."""
    shares = read_changes(spark, table_path, SHARE_KEY).filter("n > 0")
    days = shares.groupBy("patient_id", "metric", F.date_from_unix_date("day").alias("day")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
    )
    mean = F.col("total") / F.col("n")
    return days.select(
        "patient_id", "metric", "day", "n", "total", mean.alias("mean_value"), "min_value", "max_value",
        F.when(F.col("metric") == "steps", F.col("total")).otherwise(mean).alias("value"),
    )


ship_by_value(__name__)
