"""When a patient's daily values settled at a lasting new level.

A series is cut into runs so that the squared deviations from each run's mean, plus a
penalty per run, are smallest. The penalty follows the series' own day-to-day noise, so
only changes that stand out from it make a cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.shipping import ship_by_value

#: Fewest values in a run.
SHORTEST = 7
#: Penalty per run, in units of ln(n) and of the noise.
PENALTY = 3.0
#: Sums this close, relative to the series' whole spread, count as equal.
_EQUAL = 1e-12
#: Series that are cut side by side; few enough for their working arrays to stay in the processor's cache.
_TOGETHER = 64

_SERIES = ["patient_id", "metric"]


def cuts(values: np.ndarray) -> list[int]:
    """Where each run of the best division begins, the first at 0; of equal divisions one with fewest runs."""
    return cuts_of([values])[0]


def cuts_of(series: Sequence[np.ndarray]) -> list[list[int]]:
    """``cuts`` of each series, worked out for many series at a time."""
    found = [[0]] * len(series)
    long = [i for i, values in enumerate(series) if len(values) >= 2 * SHORTEST and np.abs(values).max() > 0]
    # Series of about the same length share a block, so little of it is padding.
    long.sort(key=lambda i: len(series[i]))
    for at in range(0, len(long), _TOGETHER):
        block = long[at:at + _TOGETHER]
        for i, begins in zip(block, _best_divisions([series[i] for i in block]), strict=True):
            found[i] = begins
    return found


def _best_divisions(series: list[np.ndarray]) -> list[list[int]]:
    """Best divisions of series that have room for two runs and are not all 0.

    Best divisions of all beginnings of a series are built up in turn: each ends in a run
    whose own beginning is tried at every place. Time grows with the square of the number
    of days, which the calendar bounds.
    """
    width = max(map(len, series))
    total, squares = (np.zeros((len(series), width + 1), dtype=np.longdouble) for _ in range(2))
    penalty, equal = (np.zeros((len(series), 1), dtype=np.longdouble) for _ in range(2))
    for row, values in enumerate(series):
        n = len(values)
        x = (values / np.abs(values).max()).astype(np.longdouble)
        x -= x.mean()
        total[row, 1:n + 1], squares[row, 1:n + 1] = np.cumsum(x), np.cumsum(x * x)
        penalty[row] = PENALTY * np.log(n) * np.mean(np.diff(x) ** 2) / 2
        equal[row] = _EQUAL * max(squares[row, n], penalty[row, 0])
    best = np.full(total.shape, np.inf, dtype=np.longdouble)
    runs, begin = np.zeros(total.shape, dtype=int), np.zeros(total.shape, dtype=int)
    best[:, 0] = 0
    rows = np.arange(len(series))
    for end in range(SHORTEST, width + 1):
        tried = end - SHORTEST + 1
        spread = squares[:, end, None] - squares[:, :tried] - (total[:, end, None] - total[:, :tried]) ** 2 / (end - np.arange(tried))
        cost = best[:, :tried] + np.maximum(spread, 0) + penalty
        near = cost <= cost.min(axis=1, keepdims=True) + equal
        chosen = np.argmin(np.where(near, runs[:, :tried], width + 1), axis=1)
        begin[:, end] = chosen
        best[:, end], runs[:, end] = cost[rows, chosen], runs[rows, chosen] + 1
    found = []
    for row, values in enumerate(series):
        begins = [int(begin[row, len(values)])]
        while begins[-1]:
            begins.append(int(begin[row, begins[-1]]))
        found.append(begins[::-1])
    return found


def _begins(series: pd.Series) -> pd.Series:
    return pd.Series(cuts_of([np.asarray(values, dtype=float) for values in series]), dtype=object)


ship_by_value(__name__)
run_begins = F.pandas_udf(_begins, T.ArrayType(T.IntegerType()))


def signal_shifts(values: DataFrame) -> DataFrame:
    """One row per run of each patient's and metric's daily ``value``: its days, mean and the mean before.

    A series is one row, with at most one value for each day of the calendar.
    """
    series = values.groupBy(*_SERIES).agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("_days"))
    series = series.withColumn("_begins", run_begins(F.col("_days.value")))
    end = F.coalesce(F.get("_begins", F.col("_place") + 1), F.size("_days"))
    runs = series.select(*_SERIES, "_days", "_begins", F.posexplode("_begins").alias("_place", "_begin")).select(
        *_SERIES, (F.col("_place") + 1).alias("segment"), F.slice("_days", F.col("_begin") + 1, end - F.col("_begin")).alias("_run")
    )
    sums = F.aggregate("_run", F.lit(0.0), lambda total, day: total + day["value"])
    before = F.lag("mean_value").over(Window.partitionBy(*_SERIES).orderBy("segment"))
    return runs.select(
        *_SERIES, "segment", F.get("_run", F.lit(0))["day"].alias("first_day"), F.element_at("_run", -1)["day"].alias("last_day"),
        F.size("_run").alias("days"), (sums / F.size("_run")).alias("mean_value"),
    ).withColumn("previous_mean", before)
