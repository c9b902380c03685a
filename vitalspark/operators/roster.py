"""The patient roster: bulk enrollment and what happened to each request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROSTER_COLUMNS = ["patient_id", "store_id", "display_label", "enrolled_at"]


def _pick_key():
    # Lowest (store_id, display_label) in binary order with null labels first,
    # then the lowest request_id.
    return F.struct(
        "store_id", F.col("display_label").isNotNull().alias("_has_label"), "display_label", "request_id"
    )


def kept_requests(requests: DataFrame) -> DataFrame:
    """Per requested patient id, the request that enrollment keeps."""
    picked = requests.groupBy("patient_id").agg(F.min(_pick_key()).alias("_k"))
    return picked.select(
        "patient_id", F.col("_k.store_id").alias("store_id"), F.col("_k.display_label").alias("display_label"),
        F.col("_k.request_id").alias("request_id"),
    )


def enroll(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """The roster plus one row per requested id it lacks; existing rows win.

    Among a new id's requests the lowest (store_id, display_label) is kept, and
    ``enrolled_at`` is the earliest request time for that store and label.
    """
    new = requests.join(roster.select("patient_id"), "patient_id", "left_anti")
    groups = new.groupBy("patient_id", "store_id", "display_label").agg(
        F.min("requested_at").alias("enrolled_at")
    )
    added = groups.groupBy("patient_id").agg(
        F.min(F.struct("store_id", F.col("display_label").isNotNull().alias("_has_label"),
                       "display_label", "enrolled_at")).alias("_k")
    ).select("patient_id", "_k.store_id", "_k.display_label", "_k.enrolled_at")
    return roster.select(*ROSTER_COLUMNS).unionByName(added.select(*ROSTER_COLUMNS))


def request_audit(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's outcome: already_enrolled, added or superseded."""
    enrolled = roster.select("patient_id", F.lit(True).alias("_enrolled"))
    kept = kept_requests(requests.join(enrolled, "patient_id", "left_anti")).select(
        "request_id", F.lit(True).alias("_kept")
    )
    stores = requests.groupBy("patient_id").agg(F.countDistinct("store_id").alias("_stores"))
    joined = requests.join(enrolled, "patient_id", "left").join(kept, "request_id", "left").join(
        stores, "patient_id", "left"
    )
    outcome = (
        F.when(F.col("_enrolled").isNotNull(), F.lit("already_enrolled"))
        .when(F.col("_kept").isNotNull(), F.lit("added"))
        .otherwise(F.lit("superseded"))
    )
    return joined.select(
        "request_id", "patient_id", "store_id", outcome.alias("outcome"),
        (F.col("_stores") > 1).alias("other_store"),
    )
