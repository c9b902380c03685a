"""Rows of a stream that wait, in order, until no earlier one can still arrive.

What a key receives in one micro-batch is kept as one entry, and a key is woken when the
watermark has reached its first row. So reads and writes of the state follow the keys that
a micro-batch touches, not the single rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pandas as pd

from vitalspark.functions.shipping import ship_by_value


def plain_rows(piece: pd.DataFrame, columns: list[str]) -> list[list]:
    """Rows as lists of plain values that JSON can hold, with None for nulls and whole numbers for ``_us`` columns."""
    values = []
    for name in columns:
        column = piece[name].astype(object).where(piece[name].notna(), None).tolist()
        values.append([None if v is None else int(v) for v in column] if name.endswith("_us") else column)
    return [list(row) for row in zip(*values, strict=True)]


class Waiting:
    """One key's undecided rows, each a list that begins with its time in microseconds and its id."""

    def __init__(self, handle) -> None:
        self.handle = handle
        self.parcels = handle.getListState("pending", "rows string")

    def add(self, rows: Iterable[list], decided_us: int) -> None:
        """Keeps rows; those at or behind the watermark are late, or repeats of decided ones, and are dropped."""
        rows = [row for row in rows if row[0] > decided_us]
        if rows:
            self.parcels.appendValue((json.dumps(rows),))
            self._wake(rows)

    def due(self, decided_us: int) -> list[list]:
        """Takes out the rows that the watermark has reached, in the order of time and id; copies count once."""
        rows = {row[1]: row for (parcel,) in list(self.parcels.get()) for row in json.loads(parcel)}
        reached = sorted((row for row in rows.values() if row[0] <= decided_us), key=lambda row: row[:2])
        if reached:
            left = [row for row in rows.values() if row[0] > decided_us]
            if left:
                self.parcels.put([(json.dumps(left),)])
                self._wake(left)
            else:
                self.parcels.clear()
        return reached

    def _wake(self, rows: list[list]) -> None:
        self.handle.registerTimer(-(-min(row[0] for row in rows) // 1000))


ship_by_value(__name__)
