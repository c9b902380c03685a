"""Portal redemption attempts decided continuously against the code ledger.

Each arriving attempt is looked up in the ledger as it stands (a stream-static
join against the newest row per (store, code string), computed once and
checkpointed so every micro-batch reads the small lookup, not the ledger).
Attempts are then dealt to buckets by the code they reached and decided there in
(attempted_at, attempt_id) order once the watermark passes them. Only one attempt
can use a code, so a bucket's state is its undecided attempts and the codes that
were used, until these expire (from then on every attempt on them fails anyway); so
it stays bounded. Rows at or behind the watermark when they arrive are late and
dropped; that includes a repeat of an attempt already decided, while repeats
arriving earlier count once.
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
from vitalspark.operators.codes import (
    CONSENT_REQUIRED, NO_LONGER_VALID, NOT_FOUND, REDEEMED, newest_by_code,
)
from vitalspark.streaming.runner import inclusive
from vitalspark.streaming.waiting import Waiting, plain_rows

#: How far attempts may arrive behind the newest, that far included.
LATENESS = "1 day"
OUTCOME_SCHEMA = (
    "store_id string, attempt_id long, device_id string, code_id string, outcome string, attempted_at timestamp"
)
ATTEMPT = ["attempted_us", "attempt_id", "store_id", "device_id", "consent", "code_id", "spent", "expires_us"]
#: Groups that codes are dealt to; at most so many tasks share the work.
BUCKETS = 512
_DAY_US = 86_400_000_000


def ledger_lookup(ledger: DataFrame) -> DataFrame:
    """What a typed string reaches: the newest ledger row per (store, code)."""
    top = newest_by_code(ledger)
    return top.select(
        "store_id",
        F.col("code").alias("norm"),
        F.col("id").alias("code_id"),
        (
            F.col("revoked")
            | F.col("redeemed_at").isNotNull()
            | F.col("expires_at").isNull()
        ).alias("spent"),
        F.unix_micros("expires_at").alias("expires_us"),
    )


def keyed_attempts(attempts: DataFrame, lookup: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    typed = attempts.withColumn("norm", normalize_code("raw_code"))
    matched = typed.join(lookup, ["store_id", "norm"], "left")
    # Attempts that reached no code don't depend on one another, so they spread by their id.
    own = F.coalesce("code_id", F.col("attempt_id").cast("string"))
    return matched.select(
        F.pmod(F.xxhash64("store_id", own), F.lit(buckets)).alias("bucket"),
        "attempted_at",
        F.unix_micros("attempted_at").alias("attempted_us"),
        "attempt_id",
        "store_id",
        "device_id",
        F.coalesce(F.col("consent"), F.lit(False)).alias("consent"),
        "code_id",
        F.coalesce(F.col("spent"), F.lit(False)).alias("spent"),
        "expires_us",
    )


class Attempts(StatefulProcessor):
    """Decides the attempts of one bucket of codes in the order of time."""

    def init(self, handle) -> None:
        self.waiting = Waiting(handle)
        self.used = handle.getMapState("used", "store_id string, code_id string", "until_us long")
        self.ends = handle.getMapState("ends", "day long", "codes string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        decided_us = timerValues.getCurrentWatermarkInMs() * 1000
        for piece in rows:
            self.waiting.add(plain_rows(piece, ATTEMPT), decided_us)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        decided_us = timerValues.getCurrentWatermarkInMs() * 1000
        due = self.waiting.due(decided_us)
        if not due:
            return
        any_used = self.used.exists()
        used: dict[tuple[str, str], bool] = {}
        ending: dict[int, list[tuple[str, str]]] = {}
        out = []
        for attempted_us, attempt_id, store_id, device_id, consent, code_id, spent, expires_us in due:
            code = (store_id, code_id)
            if not consent:
                outcome, code_id = CONSENT_REQUIRED, None
            elif code_id is None:
                outcome = NOT_FOUND
            elif spent or expires_us is None or attempted_us >= expires_us:
                outcome = NO_LONGER_VALID
            else:
                if code not in used:
                    used[code] = any_used and self.used.containsKey(code)
                outcome = NO_LONGER_VALID if used[code] else REDEEMED
                if not used[code]:
                    used[code] = True
                    # Once a code has expired, every attempt on it fails anyway.
                    if expires_us > decided_us:
                        self.used.updateValue(code, (expires_us,))
                        ending.setdefault(expires_us // _DAY_US, []).append(code)
            out.append((store_id, attempt_id, device_id, code_id, outcome, attempted_us))
        self._forget(decided_us, ending)
        pdf = pd.DataFrame(out, columns=["store_id", "attempt_id", "device_id", "code_id", "outcome", "attempted_at"])
        pdf["attempted_at"] = pd.to_datetime(pdf["attempted_at"], unit="us")
        yield pdf

    def _forget(self, decided_us: int, ending: dict[int, list[tuple[str, str]]]) -> None:
        """Notes on which day used codes expire and drops those of days that have passed."""
        for day, codes in ending.items():
            stored = self.ends.getValue((day,))
            self.ends.updateValue((day,), (json.dumps((json.loads(stored[0]) if stored else []) + codes),))
        for day in [day for (day,) in self.ends.keys() if (day + 1) * _DAY_US <= decided_us]:
            for code in json.loads(self.ends.getValue((day,))[0]):
                self.used.removeKey(tuple(code))
            self.ends.removeKey((day,))

    def close(self) -> None:
        pass


ship_by_value(__name__)


def redemption_outcomes(attempts: DataFrame, ledger: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming outcomes of portal attempts, appended once each.

    ``attempts`` is a streaming DataFrame with redeem_attempts' columns and
    ``ledger`` the (static) code ledger. The lookup is checkpointed to the
    shared checkpoint folder so its lineage is cut and executor loss cannot
    force a re-read of the ledger.
    """
    lookup = ledger_lookup(ledger).checkpoint(eager=True)
    keyed = keyed_attempts(attempts.withWatermark("attempted_at", inclusive(lateness)), lookup)
    return keyed.groupBy("bucket").transformWithStateInPandas(Attempts(), OUTCOME_SCHEMA, "Append", "EventTime")
