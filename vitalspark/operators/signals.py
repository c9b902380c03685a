"""Per-patient biosignal summaries: daily values, rolling means, weekly trends,
baselines, sleep nights, sleep timing and a transparent recovery view.

"Day" is the local date of a sample's start. A day without data is absent, not
zero. A baseline is the mean daily value over days d-28..d-1 and is null with
fewer than 5 observed days. Output is informational and is not a diagnosis.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.times import local_day, shift_minutes, week_start
from vitalspark.operators.ingest import NUMERIC_METRICS
from vitalspark.operators.ordering import previous_value

BASELINE_DAYS = 28
BASELINE_MIN_DAYS = 5


# ---------------------------------------------------------------- daily values

def daily_summary(samples: DataFrame) -> DataFrame:
    """Count, sum, mean, min and max per patient, numeric metric and local day.

    The day's ``value`` is the sum for steps and the mean otherwise.
    """
    daily = (
        samples.filter(F.col("metric").isin(*NUMERIC_METRICS))
        .withColumn("day", local_day("start_at", "utc_offset_min"))
        .groupBy("patient_id", "metric", "day")
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return daily.withColumn(
        "value", F.when(F.col("metric") == "steps", F.col("total")).otherwise(F.col("mean_value"))
    )


def metric_days(daily: DataFrame, metric: str) -> DataFrame:
    return daily.filter(F.col("metric") == metric).select("patient_id", "day", "value")


def _day_window(keys, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(lo, hi)


def with_baseline(values: DataFrame, keys=("patient_id",), out: str = "baseline") -> DataFrame:
    """Add the mean of ``value`` over days d-28..d-1 (null with fewer than 5 days).

    Rows are one per key and day, so each window holds at most one row per day.
    """
    w = _day_window(keys, -BASELINE_DAYS, -1)
    return values.withColumn(
        out,
        F.when(F.count("value").over(w) >= BASELINE_MIN_DAYS, F.avg("value").over(w)),
    )


def hrv_rolling(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily HRV over calendar days d-(days-1)..d, with the days observed."""
    w = _day_window(["patient_id"], -(days - 1), 0)
    return metric_days(daily, "hrv").select(
        "patient_id", "day",
        F.avg("value").over(w).alias("hrv_7d"),
        F.count("value").over(w).cast("int").alias("days_observed"),
    )


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Mean daily value per Monday-based week, with change against the week before.

    The previous week is the prior row of the (patient, metric) in week order
    when it starts exactly 7 days earlier. A window over the weekly rows (at
    most one per week) reads the daily table once, where a self-join would
    compute it twice.
    """
    weeks = (
        daily.withColumn("week_start", week_start("day"))
        .groupBy("patient_id", "metric", "week_start")
        .agg(F.avg("value").alias("week_mean"), F.count("*").cast("int").alias("days"))
    )
    w = Window.partitionBy("patient_id", "metric").orderBy("week_start")
    prev_mean = F.when(
        F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("week_mean").over(w)
    )
    change = F.col("week_mean") - F.col("_prev_mean")
    return (
        weeks.withColumn("_prev_mean", prev_mean)
        .select(
            "patient_id", "metric", "week_start", "week_mean", "days",
            change.alias("change"),
            F.when(F.col("_prev_mean") != 0, change / F.col("_prev_mean") * 100).alias("pct_change"),
        )
    )


def resting_heart_rate(daily: DataFrame) -> DataFrame:
    """Daily resting heart rate with its 28-day baseline and the difference."""
    rhr = with_baseline(metric_days(daily, "resting_hr"))
    return rhr.select(
        "patient_id", "day", F.col("value").alias("rhr"), "baseline",
        (F.col("value") - F.col("baseline")).alias("delta"),
    )


def steps_weekly(daily: DataFrame, active_threshold: float = 5000.0) -> DataFrame:
    """Weekly step totals, days with data, active days and the best day."""
    steps = metric_days(daily, "steps").withColumn("week_start", week_start("day"))
    return steps.groupBy("patient_id", "week_start").agg(
        F.sum("value").alias("total_steps"),
        F.count("*").cast("int").alias("days"),
        F.count_if(F.col("value") >= active_threshold).cast("int").alias("active_days"),
        # Largest total; the earliest day on ties (negated day sorts earlier days higher).
        F.max(F.struct("value", (-F.unix_date("day")).alias("neg_day"), "day"))["day"].alias("best_day"),
    )


# ---------------------------------------------------------------- sleep

def _merged_by_day(asleep: DataFrame) -> DataFrame:
    """Intervals that overlap or touch, merged among those that begin on the same UTC day."""
    w = Window.partitionBy("patient_id", "_day").orderBy("start_at", "end_at")
    running_end = F.max("end_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(running_end.isNull() | (F.col("start_at") > running_end), 1).otherwise(0)
    pieces = asleep.withColumn("_opens", opens).withColumn(
        "_piece", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return pieces.groupBy("patient_id", "_day", "_piece").agg(
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        F.min(F.struct("start_at", "end_at", "utc_offset_min"))["utc_offset_min"].alias("utc_offset_min"),
    ).drop("_piece")


def merged_sleep(samples: DataFrame) -> DataFrame:
    """Asleep intervals merged per patient.

    Intervals are sorted only within (patient, UTC day of start) and merged there. Then
    each day is one row, and the latest end of all earlier days is carried to it: the pieces
    that begin by then continue what came before, and the others open merged intervals,
    numbered by running counts. So no task sorts more than one patient's day of intervals,
    however many a patient has; what is sorted per patient is a row for each day.
    """
    asleep = samples.filter((F.col("metric") == "sleep") & (F.col("category") == "asleep")).select(
        "patient_id", "start_at", "end_at", "utc_offset_min", F.to_date("start_at").alias("_day"),
    )
    days = _merged_by_day(asleep).groupBy("patient_id", "_day").agg(
        F.sort_array(F.collect_list(F.struct("start_at", "end_at", "utc_offset_min"))).alias("_pieces"),
        F.max("end_at").alias("_end"),
    )
    earlier = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carried", F.max("_end").over(earlier))
    # Pieces of a day are apart and in order, so those that continue earlier days come first.
    days = days.withColumn(
        "_continued", F.size(F.filter("_pieces", lambda p: F.coalesce(p["start_at"] <= F.col("_carried"), F.lit(False))))
    )
    days = days.withColumn("_before", F.coalesce(F.sum(F.size("_pieces") - F.col("_continued")).over(earlier), F.lit(0)))
    pieces = days.select("patient_id", "_before", "_continued", F.posexplode("_pieces").alias("_place", "_piece"))
    island = F.col("_before") + F.greatest(F.col("_place") + 1 - F.col("_continued"), F.lit(0))
    return pieces.groupBy("patient_id", island.alias("_island")).agg(
        F.min("_piece.start_at").alias("start_at"),
        F.max("_piece.end_at").alias("end_at"),
        F.min("_piece")["utc_offset_min"].alias("utc_offset_min"),
    ).drop("_island")


def sleep_nights(samples: DataFrame) -> DataFrame:
    """One row per patient and night with onset, wake, midpoint and minutes asleep.

    A merged interval belongs to the date of (its start + its earliest sample's
    UTC offset + 12 hours). ``utc_offset_min`` is that of the night's first sample.
    """
    merged = merged_sleep(samples)
    merged = merged.withColumn(
        "night",
        F.to_date(shift_minutes("start_at", F.col("utc_offset_min") + F.lit(12 * 60))),
    ).withColumn("_minutes", (F.unix_micros("end_at") - F.unix_micros("start_at")) / F.lit(60_000_000.0))
    nights = merged.groupBy("patient_id", "night").agg(
        F.min("start_at").alias("onset"),
        F.max("end_at").alias("wake"),
        F.sum("_minutes").alias("minutes_asleep"),
        F.min(F.struct("start_at", "utc_offset_min"))["utc_offset_min"].alias("utc_offset_min"),
    )
    midpoint = F.timestamp_micros(
        F.unix_micros("onset") + F.floor((F.unix_micros("wake") - F.unix_micros("onset")) / 2).cast("long")
    )
    return nights.select(
        "patient_id", "night", "onset", "wake", midpoint.alias("midpoint"), "minutes_asleep",
        "utc_offset_min",
    )


def sleep_values(nights: DataFrame) -> DataFrame:
    """Nights as daily values: minutes asleep by night date."""
    return nights.select("patient_id", F.col("night").alias("day"), F.col("minutes_asleep").alias("value"))


def sleep_consistency(nights: DataFrame, days: int = 7, min_nights: int = 3) -> DataFrame:
    """Circular spread of local sleep midpoints over nights n-(days-1)..n, in minutes.

    Each midpoint's local clock time becomes an angle; R is the length of the
    mean unit vector (capped at 1) and the spread is 1440/(2 pi) * sqrt(-2 ln R).
    """
    local_minutes = F.pmod(
        F.unix_micros(shift_minutes("midpoint", "utc_offset_min")) / F.lit(60_000_000.0), F.lit(1440.0)
    )
    angle = local_minutes * F.lit(2 * math.pi / 1440)
    w = Window.partitionBy("patient_id").orderBy(F.unix_date("night")).rangeBetween(-(days - 1), 0)
    stats = nights.select(
        "patient_id", "night",
        F.count("*").over(w).alias("_n"),
        F.avg(F.sin(angle)).over(w).alias("_s"),
        F.avg(F.cos(angle)).over(w).alias("_c"),
    )
    r = F.least(F.lit(1.0), F.hypot("_s", "_c"))
    spread = F.lit(1440 / (2 * math.pi)) * F.sqrt(F.lit(-2.0) * F.log(r))
    return stats.select(
        "patient_id", "night", F.col("_n").cast("int").alias("nights"),
        F.when((F.col("_n") >= min_nights) & (r > 0), spread).alias("spread_min"),
    )


def sleep_weekly(nights: DataFrame) -> DataFrame:
    """Weekly sleep duration and timing (local clock text of earliest onset and latest wake)."""
    weekly = nights.withColumn("week_start", week_start("night")).groupBy("patient_id", "week_start").agg(
        F.count("*").cast("int").alias("nights"),
        F.avg("minutes_asleep").alias("mean_minutes"),
        F.min("minutes_asleep").alias("min_minutes"),
        F.max("minutes_asleep").alias("max_minutes"),
        F.min(F.struct("onset", "utc_offset_min")).alias("_first"),
        F.max(F.struct("wake", "utc_offset_min")).alias("_last"),
    )
    def clock(s: str, f: str):
        return F.date_format(shift_minutes(F.col(s)[f], F.col(s)["utc_offset_min"]), "HH:mm")

    return weekly.select(
        "patient_id", "week_start", "nights", "mean_minutes", "min_minutes", "max_minutes",
        clock("_first", "onset").alias("earliest_onset_local"),
        clock("_last", "wake").alias("latest_wake_local"),
    )


# ---------------------------------------------------------------- recovery and alerts

def recovery_view(daily: DataFrame, nights: DataFrame,
                  low: float = 0.9, high: float = 1.1) -> DataFrame:
    """HRV, resting rate and sleep against the patient's own baselines, with a band.

    hrv_ratio = hrv / baseline, rhr_ratio = baseline / rhr (a lower rate reads
    higher), sleep_ratio = minutes / baseline. The index is the mean of the
    ratios present and needs the HRV ratio.
    """
    def side(values: DataFrame, name: str) -> DataFrame:
        b = with_baseline(values)
        return b.select("patient_id", "day", F.col("value").alias(name), F.col("baseline").alias(f"{name}_base"))

    hrv = side(metric_days(daily, "hrv"), "hrv")
    rhr = side(metric_days(daily, "resting_hr"), "rhr")
    slp = side(sleep_values(nights), "sleep")
    joined = hrv.join(rhr, ["patient_id", "day"], "full").join(slp, ["patient_id", "day"], "full")

    def ratio(num, den):
        return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num / den)

    hrv_ratio = ratio(F.col("hrv"), F.col("hrv_base"))
    rhr_ratio = ratio(F.col("rhr_base"), F.col("rhr"))
    sleep_ratio = ratio(F.col("sleep"), F.col("sleep_base"))
    out = joined.select("patient_id", "day", hrv_ratio.alias("hrv_ratio"),
                        rhr_ratio.alias("rhr_ratio"), sleep_ratio.alias("sleep_ratio"))
    present = [F.col(c) for c in ("hrv_ratio", "rhr_ratio", "sleep_ratio")]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in present), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in present), F.lit(0))
    index = F.when(F.col("hrv_ratio").isNotNull(), total / count)
    out = out.withColumn("index", index)
    band = (
        F.when(F.col("index").isNull(), F.lit("insufficient_data"))
        .when(F.col("index") < low, F.lit("below_baseline"))
        .when(F.col("index") > high, F.lit("above_baseline"))
        .otherwise(F.lit("typical"))
    )
    return out.withColumn("band", band)


def recovery_band_weekly(view: DataFrame) -> DataFrame:
    return view.withColumn("week_start", week_start("day")).groupBy("patient_id", "week_start").agg(
        *[F.count_if(F.col("band") == b).cast("int").alias(b)
          for b in ("below_baseline", "typical", "above_baseline", "insufficient_data")],
        F.avg("index").alias("mean_index"),
    )


def metric_values(daily: DataFrame, nights: DataFrame) -> DataFrame:
    """Daily values of all four metrics in long form: (patient_id, metric, day, value)."""
    numeric = daily.select("patient_id", "metric", "day", "value")
    sleep = sleep_values(nights).select("patient_id", F.lit("sleep").alias("metric"), "day", "value")
    return numeric.unionByName(sleep)


def with_broken_rules(values: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Values beside each rule whose ratio value / baseline is strictly beyond.

    ``how="left"`` keeps values that break no rule, with a null ``rule_id``. The
    rules are a handful of rows that clinicians maintain, so they are broadcast.
    """
    observed = F.when(F.col("baseline") != 0, F.col("value") / F.col("baseline"))
    beyond = F.broadcast(rules.select(
        "rule_id", F.col("metric").alias("_rule_metric"), "direction", F.col("ratio").alias("_rule_ratio")
    ))
    hit = (
        ((F.col("direction") == "below") & (F.col("ratio_observed") < F.col("_rule_ratio")))
        | ((F.col("direction") == "above") & (F.col("ratio_observed") > F.col("_rule_ratio")))
    )
    return values.withColumn("ratio_observed", observed).join(
        beyond, (F.col("metric") == F.col("_rule_metric")) & hit, how
    ).drop("_rule_metric", "_rule_ratio")


def alerts(daily: DataFrame, nights: DataFrame, rules: DataFrame) -> DataFrame:
    """Patient-days where value / baseline is strictly beyond a rule's ratio."""
    values = with_baseline(metric_values(daily, nights), keys=("patient_id", "metric"))
    return with_broken_rules(values, rules).select(
        "patient_id", "day", "rule_id", "metric", "value", "baseline", "ratio_observed", "direction",
    )


ALERT_KEY = ["patient_id", "day", "rule_id"]


def alert_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Alerts raised, withdrawn or revised between two states of the alerts table.

    Values and baselines that differ by no more than ``tolerance``, relative to the
    larger, count as equal.
    """
    def side(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select(
            *ALERT_KEY, F.col("value").alias(f"{name}_value"), F.col("baseline").alias(f"{name}_baseline"),
            F.lit(True).alias(f"_{name}"),
        )

    def differs(column: str) -> Column:
        old, new = F.col(f"old_{column}"), F.col(f"new_{column}")
        return F.abs(new - old) > F.greatest(F.abs(old), F.abs(new)) * tolerance

    change = (
        F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn")
        .when(differs("value") | differs("baseline"), "revised")
    )
    both = side(before, "old").join(side(after, "new"), ALERT_KEY, "full").withColumn("change", change)
    return both.filter(F.col("change").isNotNull()).select(
        *ALERT_KEY, "change", "old_value", "old_baseline", "new_value", "new_baseline"
    )


def apply_alert_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """(patient_id, day, rule_id, value, baseline) of the alerts after ``changes``."""
    columns = [*ALERT_KEY, "value", "baseline"]
    current = changes.filter(F.col("change") != "withdrawn").select(
        *ALERT_KEY, F.col("new_value").alias("value"), F.col("new_baseline").alias("baseline")
    )
    return alerts.select(columns).join(changes, ALERT_KEY, "left_anti").unionByName(current)


def offset_changes(samples: DataFrame) -> DataFrame:
    """Samples whose UTC offset differs from the patient's previous sample.

    Samples are ordered by (start_at, metric, source, utc_offset_min). The
    previous value is found within (patient, UTC day) and carried across days
    through a per-day table, so one patient's history is not sorted in one task.
    """
    order = ["start_at", "metric", "source", "utc_offset_min"]
    with_prev = previous_value(
        samples.select("patient_id", *order), ["patient_id"], order, "utc_offset_min", F.to_date("start_at"), "_prev",
    )
    return with_prev.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("utc_offset_min"))).select(
        "patient_id", F.col("start_at").alias("changed_at"),
        F.col("_prev").alias("from_offset"), F.col("utc_offset_min").alias("to_offset"),
    )
