"""Redeem outcomes of a clinic command log read as an unbounded stream.

The batch replay decomposes the log into joins and windows; a stream has to
keep state instead. Commands are routed to keys ``(store_id, bucket)``:

* an issue goes to the bucket of its code string and a redeem to the bucket of
  its normalised typed string, so a redeem always meets the codes it can match;
* a revoke or purge goes to every bucket of its store (``explode``), since it
  may touch codes anywhere in the store.

Each key therefore sees, in order, exactly the commands that decide its redeems,
and a clinic with a third of all traffic still spreads over ``buckets`` tasks.
Its state on disk is the commands not yet decided, and two maps: the codes alive
since the store's last purge (expired ones included), by code string, and the
strings by code id, so that a revoke finds its code. Commands decided together read
and write each entry they name once. A command is applied once the event-time watermark
has reached it, so no earlier command of the store can still arrive; what
arrives behind the watermark is a late repeat or too late, and is dropped.
Outcomes are appended once each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from vitalspark.functions.shipping import ship_by_value
from vitalspark.functions.text import normalize_code
from vitalspark.operators.codes import CONSENT_REQUIRED, NO_LONGER_VALID, NOT_FOUND, REDEEMED
from vitalspark.streaming.runner import inclusive
from vitalspark.streaming.waiting import Waiting, plain_rows

#: How far commands may arrive behind the newest, that far included.
LATENESS = "3 days"
BUCKETS = 32

OUTCOME_SCHEMA = (
    "store_id string, cmd_id long, cmd_at timestamp, device_id string, code_id string, outcome string"
)
COMMAND = ["cmd_us", "cmd_id", "op", "code_id", "match_key", "expires_us", "device_id", "consent"]
_FANNED_OUT = ("revoke", "purge")
_APPLIED = ("issue", "redeem") + _FANNED_OUT


def route(commands: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Commands that change or read codes, keyed by (store_id, bucket)."""
    op = F.col("op")
    match_key = F.when(op == "redeem", normalize_code("code")).when(op == "issue", F.col("code"))
    own = F.array(F.pmod(F.xxhash64(match_key), F.lit(buckets)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    return commands.filter(op.isin(*_APPLIED)).select(
        "store_id",
        F.explode(F.when(op.isin(*_FANNED_OUT), every).otherwise(own)).alias("bucket"),
        "cmd_at",
        F.unix_micros("cmd_at").alias("cmd_us"),
        "cmd_id",
        "op",
        "code_id",
        match_key.alias("match_key"),
        F.unix_micros("expires_at").alias("expires_us"),
        "device_id",
        F.coalesce(F.col("consent"), F.lit(False)).alias("consent"),
    )


class Entries:
    """Entries of a map state that one call reads and changes: each is read once at most, and written once by ``save``."""

    def __init__(self, state) -> None:
        self.state = state
        self.empty = not state.exists()
        self.cleared = False
        self.held: dict[str, tuple | None] = {}
        self.changed: set[str] = set()

    def get(self, name: str) -> tuple | None:
        if name not in self.held:
            stored = None if self.empty else self.state.getValue((name,))
            self.held[name] = tuple(stored) if stored else None
        return self.held[name]

    def put(self, name: str, value: tuple) -> None:
        self.held[name] = value
        self.changed.add(name)

    def clear(self) -> None:
        self.cleared = self.cleared or not self.empty
        self.empty = True
        self.held.clear()
        self.changed.clear()

    def save(self) -> None:
        if self.cleared:
            self.state.clear()
        for name in self.changed:
            self.state.updateValue((name,), self.held[name])


class Redemptions(StatefulProcessor):
    """Decides the redeems of one (store, bucket) in the order of the log."""

    def init(self, handle) -> None:
        self.waiting = Waiting(handle)
        self.code_state = handle.getMapState("codes", "code string", "code_id string, expires_us long, revoked boolean, used boolean")
        self.string_state = handle.getMapState("strings", "code_id string", "codes string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        decided_us = timerValues.getCurrentWatermarkInMs() * 1000
        for piece in rows:
            self.waiting.add(plain_rows(piece, COMMAND), decided_us)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = self.waiting.due(timerValues.getCurrentWatermarkInMs() * 1000)
        if not due:
            return
        self.codes, self.strings = Entries(self.code_state), Entries(self.string_state)
        outcomes = [outcome for command in due for outcome in self._apply(*command)]
        self.codes.save()
        self.strings.save()
        if outcomes:
            out = pd.DataFrame([(key[0], *o) for o in outcomes], columns=["store_id", "cmd_id", "cmd_at", "device_id", "code_id", "outcome"])
            out["cmd_at"] = pd.to_datetime(out["cmd_at"], unit="us")
            yield out

    def _apply(self, cmd_us: int, cmd_id: int, op: str, code_id: str | None, code: str | None, expires_us: int | None, device_id: str | None, consent: bool) -> list[tuple]:
        """Changes the codes, or returns a redeem's outcome."""
        if op == "purge":
            self.codes.clear()
            self.strings.clear()
        elif op == "revoke":
            for own in self._strings(code_id):
                held = self.codes.get(own)
                if held and held[0] == code_id:
                    self.codes.put(own, (*held[:2], True, held[3]))
        elif op == "issue" and code is not None:
            # The newest code with a string is the one lookups reach.
            self.codes.put(code, (code_id, expires_us, False, False))
            if code_id is not None:
                self.strings.put(code_id, (json.dumps([*{*self._strings(code_id), code}]),))
        elif op == "redeem":
            held = self.codes.get(code) if consent and code is not None else None
            if not consent:
                outcome = CONSENT_REQUIRED
            elif held is None:
                outcome = NOT_FOUND
            elif held[2] or held[3] or held[1] is None or cmd_us >= held[1]:
                outcome = NO_LONGER_VALID
            else:
                outcome = REDEEMED
                self.codes.put(code, (*held[:3], True))
            return [(cmd_id, cmd_us, device_id, held[0] if held else None, outcome)]
        return []

    def _strings(self, code_id: str | None) -> list[str]:
        """Code strings issued under an id: one, unless an id was issued again."""
        stored = self.strings.get(code_id) if code_id is not None else None
        return json.loads(stored[0]) if stored else []

    def close(self) -> None:
        pass


ship_by_value(__name__)


def redeem_outcomes(commands: DataFrame, lateness: str = LATENESS, buckets: int = BUCKETS) -> DataFrame:
    """Streaming outcomes of redeem commands, appended once each.

    ``commands`` is a streaming DataFrame with the access log's columns; rows may
    arrive up to ``lateness`` behind the newest, that far included. Map state needs
    the RocksDB store, which ``streaming.runner`` sets.
    """
    routed = route(commands.withWatermark("cmd_at", inclusive(lateness)), buckets)
    return routed.groupBy("store_id", "bucket").transformWithStateInPandas(Redemptions(), OUTCOME_SCHEMA, "Append", "EventTime")
