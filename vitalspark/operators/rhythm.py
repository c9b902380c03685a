"""How regular, fragmented and pronounced a patient's daily rest-activity rhythm is.

The measures are the usual ones of actigraphy, taken from hourly step totals: a
patient's month is at most 31 days of 24 hours, so it fits one row's array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.times import month_start, shift_minutes

HOURS = 24
MIN_DAYS = 7


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(values), F.lit(0))


def _mean_square(values: Column) -> Column:
    return _mean(F.transform(values, lambda v: v * v))


def _hourly_days(samples: DataFrame) -> DataFrame:
    """Per patient, month and local day with steps: its 24 hourly totals with their hour since 1970."""
    local = shift_minutes("start_at", "utc_offset_min")
    steps = samples.filter(F.col("metric") == "steps").select(
        "patient_id", F.to_date(local).alias("day"), F.hour(local).alias("hour"), "value"
    )
    totals = steps.groupBy("patient_id", "day").agg(*[
        F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("value"))), F.lit(0.0)).alias(f"_{h}")
        for h in range(HOURS)
    ])
    hours = F.array(*[
        F.struct((F.unix_date("day") * HOURS + h).alias("at"), F.col(f"_{h}").alias("x")) for h in range(HOURS)
    ])
    return totals.select("patient_id", month_start("day").alias("month"), hours.alias("hours"))


def activity_rhythm(samples: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Stability, fragmentation and amplitude of hourly steps per patient and month.

    Only days with a steps sample enter, in months with ``min_days`` of them or more.
    ``stability`` is the share of the hourly variance that the mean day explains,
    ``fragmentation`` the mean squared change from hour to hour against that variance
    (midnight counts only between days that both enter), ``m10`` and ``l5`` the most
    active 10 and least active 5 hours of the mean day, and ``amplitude`` their
    difference over their sum. A ratio is null if its divisor is 0.
    """
    months = (
        _hourly_days(samples).groupBy("patient_id", "month")
        .agg(F.sort_array(F.collect_list("hours")).alias("_days"))
        .filter(F.size("_days") >= min_days)
    )
    clock = F.sequence(F.lit(0), F.lit(HOURS - 1))
    months = months.withColumn("_points", F.flatten("_days")).withColumn(
        "_profile", F.transform(clock, lambda h: _mean(F.transform("_days", lambda day: day[h]["x"])))
    ).withColumn("_mean", _mean(F.col("_points.x")))

    last = F.size("_points") - 1
    changes = F.zip_with(
        F.slice("_points", 1, last), F.slice("_points", 2, last),
        lambda a, b: F.when(b["at"] == a["at"] + 1, b["x"] - a["x"]),
    )

    def hours_on(n: int) -> Column:
        """Means of the mean day over ``n`` hours from each hour on, past midnight."""
        around = F.concat("_profile", "_profile")
        return F.transform(clock, lambda h: _mean(F.slice(around, h + 1, n)))

    months = months.select(
        "patient_id", "month", F.size("_days").alias("days"),
        _mean_square(F.transform("_points", lambda p: p["x"] - F.col("_mean"))).alias("_variance"),
        _mean_square(F.transform("_profile", lambda p: p - F.col("_mean"))).alias("_explained"),
        _mean_square(F.filter(changes, lambda c: c.isNotNull())).alias("_changed"),
        F.array_max(hours_on(10)).alias("m10"), F.array_min(hours_on(5)).alias("l5"),
    )
    variance = F.nullif(F.col("_variance"), F.lit(0.0))
    return months.select(
        "patient_id", "month", "days",
        (F.col("_explained") / variance).alias("stability"),
        (F.col("_changed") / variance).alias("fragmentation"),
        "m10", "l5",
        ((F.col("m10") - F.col("l5")) / F.nullif(F.col("m10") + F.col("l5"), F.lit(0.0))).alias("amplitude"),
    )
