"""The access-code ledger: issue, look up, redeem, revoke, purge, mark and list.

A ledger row is ``(store_id, id, seq, code, patient_id, patient_label,
created_at, expires_at, revoked, redeemed_at)``; ``seq`` orders a store's codes
(higher is newer). Code strings are not unique: the newest row with a string
hides older ones from lookups.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.shipping import ship_by_value
from vitalspark.functions.numbers import MAX_DATE_MS, MS_PER_DAY, validity_days
from vitalspark.functions.status import STATUSES, code_status, is_redeemable
from vitalspark.functions.text import (
    CODE_ALPHABET, CODE_PATTERN, DEFAULT_LABEL, clean_label, js_trim, normalize_code,
)
from vitalspark.functions.times import expiry_display, hours_between, iso_text, truncate_ms, week_start
from vitalspark.operators.ordering import last_value, rank_in_order, running_count
from vitalspark.session import checkpoint_root

LEDGER_COLUMNS = [
    "store_id", "id", "seq", "code", "patient_id", "patient_label",
    "created_at", "expires_at", "revoked", "redeemed_at",
]

CONSENT_REQUIRED, NOT_FOUND, NO_LONGER_VALID, REDEEMED = (
    "consent_required", "not_found", "no_longer_valid", "redeemed",
)
OUTCOMES = (CONSENT_REQUIRED, NOT_FOUND, NO_LONGER_VALID, REDEEMED)


def _seq_bucket(seq: Column, descending: bool) -> Column:
    # Buckets of 65,536 positions keep a large store's ranking parallel.
    b = F.floor(seq / F.lit(65536))
    return -b if descending else b


# ---------------------------------------------------------------- reads

def with_status(codes: DataFrame, as_of: Column) -> DataFrame:
    return codes.withColumn("status", code_status(as_of))


def codes_status(codes: DataFrame, as_of: Column) -> DataFrame:
    """The code list as shown to clinicians: newest first, with status and expiry text."""
    ranked = rank_in_order(
        codes, ["store_id"], [F.col("seq").desc(), F.col("id")],
        _seq_bucket(F.col("seq"), descending=True), "position",
    )
    return ranked.select(
        "store_id", F.col("position").cast("int").alias("position"), "id", "code", "patient_label",
        expiry_display("expires_at").alias("expiry_text"),
        code_status(as_of).alias("status"),
        (~F.col("revoked")).alias("can_revoke"),
    )


def status_counts(codes: DataFrame, as_of: Column) -> DataFrame:
    """Per store, codes by status at ``as_of``."""
    s = code_status(as_of)
    return codes.groupBy("store_id").agg(
        *[F.count_if(s == name).alias(name.lower()) for name in STATUSES],
        F.count("*").alias("total"),
    ).select("store_id", "active", "expired", "redeemed", "revoked", "total")


def redeemable(codes: DataFrame, as_of: Column) -> DataFrame:
    """Codes a patient could still redeem at ``as_of``."""
    return codes.filter(is_redeemable(as_of))


def expiring(codes: DataFrame, as_of: Column, hours: int = 48) -> DataFrame:
    """Redeemable codes whose expiry falls within the next ``hours``."""
    horizon = as_of + F.expr(f"INTERVAL {int(hours)} HOURS")
    return redeemable(codes, as_of).filter(F.col("expires_at") <= horizon).select(
        "store_id", "id", "code", "patient_label", "expires_at",
        hours_between(F.col("expires_at"), as_of).alias("hours_left"),
    )


def newest_by_code(codes: DataFrame) -> DataFrame:
    """For each (store_id, code) the row with the highest seq: the one lookups reach."""
    top = codes.groupBy("store_id", "code").agg(
        F.max_by(F.struct(*[c for c in LEDGER_COLUMNS if c not in ("store_id", "code")]), "seq").alias("_top")
    )
    return top.select("store_id", "code", "_top.*")


def newest_by_id(codes: DataFrame) -> DataFrame:
    """For each (store_id, id) the row with the highest seq."""
    top = codes.groupBy("store_id", "id").agg(
        F.max_by(F.struct(*[c for c in LEDGER_COLUMNS if c not in ("store_id", "id")]), "seq").alias("_top")
    )
    return top.select("store_id", "id", "_top.*")


def lookup(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """Each typed code with the newest ledger row of the same store holding that string."""
    typed = attempts.withColumn("norm", normalize_code("raw_code"))
    hits = newest_by_code(codes).select(
        "store_id", F.col("code").alias("norm"), F.col("id").alias("code_id"),
        F.col("seq").alias("code_seq"), F.col("revoked").alias("code_revoked"),
        F.col("redeemed_at").alias("code_redeemed_at"), F.col("expires_at").alias("code_expires_at"),
        F.col("patient_label").alias("code_patient_label"), F.col("patient_id").alias("code_patient_id"),
    )
    return typed.join(hits, ["store_id", "norm"], "left")


def clash_report(codes: DataFrame) -> DataFrame:
    """Code strings held by two or more rows of a store, and the row a lookup reaches."""
    clashing = codes.groupBy("store_id", "code").agg(F.count("*").alias("holders")).filter(F.col("holders") >= 2)
    held = codes.select("store_id", "code", "seq", "id").join(clashing, ["store_id", "code"])
    groups = held.groupBy("store_id", "code", "holders").agg(
        F.max_by("id", "seq").alias("visible_id"),
        F.sort_array(F.collect_list(F.struct("seq", "id")), asc=False).alias("_all"),
    )
    return groups.select(
        "store_id", "code", "holders", "visible_id",
        F.transform(F.filter("_all", lambda s, i: i > 0), lambda s: s["id"]).alias("hidden_ids"),
    )


# ---------------------------------------------------------------- changes

def revoke(codes: DataFrame, revocations: DataFrame) -> DataFrame:
    """Set ``revoked`` on codes whose (store_id, id) is revoked, whatever their state.

    Idempotent; unknown ids change nothing.
    """
    hits = revocations.select("store_id", F.col("code_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    return codes.join(hits, ["store_id", "id"], "left").withColumn(
        "revoked", F.col("revoked") | F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def purge(codes: DataFrame, stores: DataFrame) -> DataFrame:
    """Delete every code of the given stores."""
    return codes.join(stores.select("store_id").distinct(), "store_id", "left_anti")


def mark_redeemed(codes: DataFrame, marks: DataFrame) -> DataFrame:
    """Stamp ``redeemed_at`` by (store_id, id) with no eligibility check; the last mark wins."""
    latest = marks.groupBy("store_id", "id").agg(F.max("marked_at").alias("_mark"))
    return codes.join(latest, ["store_id", "id"], "left").withColumn(
        "redeemed_at", F.coalesce(F.col("_mark"), F.col("redeemed_at"))
    ).drop("_mark")


def decide_redemptions(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """One outcome per attempt, tested in order: consent_required, not_found,
    no_longer_valid, redeemed.

    The match is the newest row with the typed string. Among eligible attempts on
    one code the earliest (attempted_at, attempt_id) redeems it; the rest find it
    used. Eligibility depends on other attempts only through that one success, so
    a grouped minimum per code replaces a sequential replay.
    """
    matched = lookup(attempts, codes)
    consent = F.coalesce(F.col("consent"), F.lit(False))
    eligible = (
        consent
        & F.col("code_id").isNotNull()
        & ~F.col("code_revoked")
        & F.col("code_redeemed_at").isNull()
        & F.col("code_expires_at").isNotNull()
        & (F.col("attempted_at") < F.col("code_expires_at"))
    )
    matched = matched.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    winners = (
        matched.filter("_eligible")
        .groupBy("store_id", "code_id")
        .agg(F.min(F.struct("attempted_at", "attempt_id")).alias("_w"))
        .select("store_id", F.col("_w.attempt_id").alias("attempt_id"), F.lit(True).alias("_won"))
    )
    decided = matched.join(winners, ["store_id", "attempt_id"], "left")
    outcome = (
        F.when(~consent, F.lit(CONSENT_REQUIRED))
        .when(F.col("code_id").isNull(), F.lit(NOT_FOUND))
        .when(F.coalesce(F.col("_won"), F.lit(False)), F.lit(REDEEMED))
        .otherwise(F.lit(NO_LONGER_VALID))
    )
    return decided.withColumn("outcome", outcome).withColumn(
        "code_id", F.when(consent, F.col("code_id"))
    ).drop("_won", "_eligible")


# ---------------------------------------------------------------- issue

def read_issue_requests(requests: DataFrame) -> DataFrame:
    """How each raw request is read: label, validity, expiry and whether it is rejected.

    A request is rejected when its validity is infinite or its expiry falls
    outside the range a browser date can hold.
    """
    days, defaulted, raised = validity_days("validity_days")
    trimmed = F.nullif(js_trim("patient_label"), F.lit(""))
    created = truncate_ms(F.col("requested_at"))
    expiry_ms = F.unix_millis(created).cast("double") + F.floor(days * F.lit(float(MS_PER_DAY)))
    rejected = (days == float("inf")) | (F.abs(expiry_ms) > F.lit(float(MAX_DATE_MS)))
    validity_ms = F.when(~rejected, F.floor(days * F.lit(float(MS_PER_DAY))).cast("long"))
    return requests.select(
        "*",
        clean_label("patient_label").alias("label"),
        days.alias("days"),
        validity_ms.alias("validity_ms"),
        trimmed.isNull().alias("label_defaulted"),
        defaulted.alias("days_defaulted"),
        raised.alias("days_raised"),
        rejected.alias("rejected"),
        created.alias("created_at"),
    )


def _random_codes(keys: pd.Series) -> pd.DataFrame:
    """A fresh UUID and an SC-XXXX-XXXX code per row, from the OS secure generator.

    Each of 8 random bytes picks a symbol by its value mod 32.
    """
    n = len(keys)
    alphabet = np.frombuffer(CODE_ALPHABET.encode("ascii"), dtype=np.uint8)
    picks = alphabet[np.frombuffer(os.urandom(8 * n), dtype=np.uint8).reshape(n, 8) % 32]
    text = [row.tobytes().decode("ascii") for row in picks]
    return pd.DataFrame({
        "id": [str(uuid.uuid4()) for _ in range(n)],
        "code": [f"SC-{t[:4]}-{t[4:]}" for t in text],
    })


ship_by_value(__name__)
random_codes = F.pandas_udf(
    _random_codes,
    T.StructType([T.StructField("id", T.StringType()), T.StructField("code", T.StringType())]),
).asNondeterministic()


def code_from_entropy(entropy: Column) -> Column:
    """SC-XXXX-XXXX from the first 8 bytes of a binary column (byte mod 32)."""
    def symbol(i: int) -> Column:
        byte = F.conv(F.hex(F.substring(entropy, i, 1)), 16, 10).cast("int")
        return F.substring(F.lit(CODE_ALPHABET), F.pmod(byte, F.lit(32)) + 1, 1)

    return F.concat(F.lit("SC-"), *[symbol(i) for i in range(1, 5)], F.lit("-"),
                    *[symbol(i) for i in range(5, 9)])


def issue_codes(requests: DataFrame, codes: DataFrame, entropy: Column | None = None,
                ids: Column | None = None, persist: bool = True) -> tuple[DataFrame, DataFrame]:
    """Issue one unused code per request; returns (issued, rejected requests).

    ``seq`` continues the store's highest ledger seq in (requested_at, request_id)
    order. Codes and ids come from a secure random source unless ``entropy`` (8+
    bytes) and ``ids`` columns are given. Random codes are checkpointed before any
    reuse so that recomputation cannot change them.
    """
    read = read_issue_requests(requests)
    accepted = read.filter(~F.col("rejected"))
    base = codes.groupBy("store_id").agg(F.max("seq").alias("_base"))
    ranked = rank_in_order(
        accepted, ["store_id"], [F.col("requested_at"), F.col("request_id")],
        F.to_date("requested_at"), "_n",
    ).join(base, "store_id", "left")
    if entropy is None:
        fresh = random_codes(F.col("request_id"))
        ranked = ranked.withColumn("_fresh", fresh)
        id_col, code_col = F.col("_fresh.id"), F.col("_fresh.code")
    else:
        id_col = ids if ids is not None else F.expr("uuid()")
        code_col = code_from_entropy(entropy)
    issued = ranked.select(
        "store_id", "request_id",
        id_col.alias("id"),
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n")).alias("seq"),
        code_col.alias("code"),
        "patient_id",
        F.col("label").alias("patient_label"),
        "created_at",
        F.timestamp_millis(F.unix_millis("created_at") + F.col("validity_ms")).alias("expires_at"),
        F.lit(False).alias("revoked"),
        F.lit(None).cast("timestamp").alias("redeemed_at"),
    )
    if persist:
        checkpoint_root(issued.sparkSession)
        issued = issued.checkpoint(eager=True)
    rejected = read.filter(F.col("rejected")).select(
        "store_id", "request_id", "validity_days", "requested_at", F.lit("expiry_out_of_range").alias("reason")
    )
    return issued, rejected


# ---------------------------------------------------------------- checks

LEDGER_PROBLEMS = (
    "null_expiry", "bad_code", "expiry_before_creation", "redeemed_after_expiry",
    "redeemed_before_creation", "revoked_and_redeemed", "duplicate_code", "duplicate_id",
    "duplicate_seq",
)


def _repeated(codes: DataFrame, key: str, flag: str) -> DataFrame:
    """(store_id, key) values held by more than one row, as a flag column."""
    many = codes.groupBy("store_id", key).count().filter(F.col("count") > 1)
    return many.select("store_id", key, F.lit(True).alias(flag))


def validate_ledger(codes: DataFrame) -> DataFrame:
    """One row per (store_id, seq, id, problem) for each rule a ledger row breaks.

    Repeats are found with grouped counts joined back, so a large store is not
    sorted in one task.
    """
    flagged = (
        codes.join(_repeated(codes, "code", "_dup_code"), ["store_id", "code"], "left")
        .join(_repeated(codes, "id", "_dup_id"), ["store_id", "id"], "left")
        .join(_repeated(codes, "seq", "_dup_seq"), ["store_id", "seq"], "left")
    )
    e, c, r = F.col("expires_at"), F.col("created_at"), F.col("redeemed_at")
    checks = {
        "null_expiry": e.isNull(),
        "bad_code": ~F.coalesce(F.col("code").rlike(CODE_PATTERN), F.lit(False)),
        "expiry_before_creation": e < c,
        "redeemed_after_expiry": r >= e,
        "redeemed_before_creation": r < c,
        "revoked_and_redeemed": F.col("revoked") & r.isNotNull(),
        "duplicate_code": F.col("_dup_code").isNotNull(),
        "duplicate_id": F.col("_dup_id").isNotNull(),
        "duplicate_seq": F.col("_dup_seq").isNotNull(),
    }
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return flagged.select("store_id", "seq", "id", F.explode(problems).alias("problem"))


# ---------------------------------------------------------------- reports

def time_to_redeem(codes: DataFrame) -> DataFrame:
    """Codes redeemed and not revoked, with the wait from issue to redemption in hours."""
    return codes.filter(F.col("redeemed_at").isNotNull() & ~F.col("revoked")).withColumn(
        "wait_hours", hours_between(F.col("redeemed_at"), F.col("created_at"))
    )


def time_to_redeem_weekly(codes: DataFrame) -> DataFrame:
    waits = time_to_redeem(codes).withColumn("week_start", week_start(F.to_date("created_at")))
    late = F.col("expires_at").isNull() | (F.col("redeemed_at") >= F.col("expires_at"))
    return waits.groupBy("store_id", "week_start").agg(
        F.count("*").alias("codes"),
        F.avg("wait_hours").alias("mean_hours"),
        F.min("wait_hours").alias("min_hours"),
        F.max("wait_hours").alias("max_hours"),
        F.count_if(late).alias("after_expiry"),
    )


def time_to_redeem_quantiles(codes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the wait per store (rank error 1/accuracy)."""
    q = F.percentile_approx("wait_hours", [0.5, 0.9], accuracy)
    return time_to_redeem(codes).groupBy("store_id").agg(
        F.count("*").alias("codes"), q.alias("_q")
    ).select("store_id", "codes", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def expiry_calendar(codes: DataFrame) -> DataFrame:
    """Per store and UTC day, unused codes expiring that day."""
    unused = codes.filter(~F.col("revoked") & F.col("redeemed_at").isNull() & F.col("expires_at").isNotNull())
    day = F.to_date("expires_at")
    same_week = week_start(F.to_date("created_at")) == week_start(day)
    return unused.groupBy("store_id", day.alias("day")).agg(
        F.count("*").alias("expiring"), F.count_if(same_week).alias("issued_same_week")
    )


def issuance_daily(codes: DataFrame) -> DataFrame:
    """Per store and UTC day of issue: issued, later redeemed, revoked, linked, default label."""
    return codes.groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("issued"),
        F.count_if(F.col("redeemed_at").isNotNull()).alias("redeemed"),
        F.count_if(F.col("revoked")).alias("revoked"),
        F.count_if(F.col("patient_id").isNotNull()).alias("linked"),
        F.count_if(F.col("patient_label") == DEFAULT_LABEL).alias("default_label"),
    )


def redemption_funnel(decided: DataFrame) -> DataFrame:
    """Per store and UTC day of attempt: attempts by outcome and distinct devices."""
    return decided.groupBy("store_id", F.to_date("attempted_at").alias("day")).agg(
        F.count("*").alias("attempts"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        F.countDistinct("device_id").alias("devices"),
    )


def guessing_devices(decided: DataFrame, hours: int = 24, threshold: int = 3) -> DataFrame:
    """Devices with many not_found attempts within a sliding window of ``hours``.

    The count in [t - hours, t] is the device's running total of misses up to t
    minus its running total before t - hours, found by an as-of lookup. Both
    steps sort per (device, day), so a device that sends most of the attempts
    (a guessing bot) still spreads over many tasks. Attempts without a device
    id cannot be attributed to a device and are left out. The totals and time
    span come from the same per-instant table as the peak, in one aggregation.
    """
    keys = ["store_id", "device_id"]
    misses = decided.filter(
        F.col("consent") & (F.col("outcome") == NOT_FOUND) & F.col("store_id").isNotNull()
        & F.col("device_id").isNotNull()
    )
    per_instant = misses.groupBy(*keys, "attempted_at").agg(F.count("*").alias("_n"))
    totals = running_count(
        per_instant, keys, [F.col("attempted_at")], F.col("_n"), F.to_date("attempted_at"), "_upto"
    )
    # Probes sort before totals at the same instant, so they see totals strictly before it.
    start = F.col("attempted_at") - F.expr(f"INTERVAL {int(hours)} HOURS")
    probes = totals.select(
        *keys, start.alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_upto"),
        F.col("attempted_at").alias("_probe_of"),
    )
    marks = totals.select(
        *keys, F.col("attempted_at").alias("_at"), F.lit(1).alias("_kind"), "_upto",
        F.lit(None).cast("timestamp").alias("_probe_of"),
    )
    before = (
        last_value(marks.unionByName(probes), keys, F.struct("_at", "_kind"), "_upto", F.to_date("_at"), "_before")
        .filter(F.col("_kind") == 0)
        .select(*keys, F.col("_probe_of").alias("attempted_at"), "_before")
    )
    counted = totals.join(before, [*keys, "attempted_at"], "left").withColumn(
        "_in_window", F.col("_upto") - F.coalesce(F.col("_before"), F.lit(0))
    )
    peaks = counted.groupBy(*keys).agg(
        F.max("_in_window").alias("max_in_24h"),
        F.sum("_n").alias("not_found"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )
    return peaks.filter(F.col("max_in_24h") >= threshold).select(
        *keys, "max_in_24h", "not_found", "first_at", "last_at"
    )


def reissue_report(codes: DataFrame) -> DataFrame:
    """Per clinic and week of a patient's first redemption: patients who redeemed,
    how many of them needed more than one code first, and the extra codes issued.

    A patient's codes before the first redeemed one (by redemption time, then
    seq) are those with a seq up to its seq. Both steps are aggregations per
    (clinic, patient), combined on the map side, and the join back has one
    row per patient on its right side.
    """
    linked = codes.filter(F.col("patient_id").isNotNull())
    first = (
        linked.filter(F.col("redeemed_at").isNotNull())
        .groupBy("store_id", "patient_id")
        .agg(F.min(F.struct("redeemed_at", "seq")).alias("_first"))
    )
    needed = (
        linked.join(first, ["store_id", "patient_id"])
        .groupBy("store_id", "patient_id", "_first")
        .agg(F.count_if(F.col("seq") <= F.col("_first.seq")).alias("_codes"))
    )
    return needed.groupBy("store_id", week_start(F.to_date("_first.redeemed_at")).alias("week_start")).agg(
        F.count("*").alias("patients_redeemed"),
        F.count_if(F.col("_codes") > 1).alias("patients_reissued"),
        F.sum(F.col("_codes") - 1).alias("extra_codes"),
    )


# ---------------------------------------------------------------- export

#: Codes of a clinic in one part of its export.
PART_CODES = 10_000


def _export_element() -> Column:
    """A code as browsers store it, as JSON text."""
    return F.to_json(
        F.struct(
            F.col("id"), F.col("code"), F.col("patient_label").alias("patientLabel"),
            iso_text("created_at").alias("createdAt"), iso_text("expires_at").alias("expiresAt"),
            F.col("revoked"), iso_text("redeemed_at").alias("redeemedAt"),
        ),
        {"ignoreNullFields": "false"},
    )


def _export_items(codes: DataFrame, *keys: str) -> DataFrame:
    """The elements of each group, newest first: seq descending, then id ascending among repeated seq."""
    newest = F.struct((-F.col("seq")).alias("_newest"), "id", _export_element().alias("_json"))
    return codes.groupBy(*keys).agg(F.sort_array(F.collect_list(newest)).alias("_items"))


def _joined_items() -> Column:
    return F.array_join(F.transform("_items", lambda x: x["_json"]), ",")


def export_lists(codes: DataFrame) -> DataFrame:
    """One newest-first JSON array per store, as browsers store code lists.

    Each element is rendered where its row lives; only the finished element
    texts are gathered per store, in seq order. A list is one value, so it must
    fit a task; ``export_parts`` has no such bound.
    """
    return _export_items(codes, "store_id").select(
        "store_id", F.concat(F.lit("["), _joined_items(), F.lit("]")).alias("payload"), F.size("_items").cast("long").alias("n_codes")
    )


def export_parts(codes: DataFrame, part_codes: int = PART_CODES) -> DataFrame:
    """The same arrays in parts of ``part_codes`` codes: a clinic's parts, joined in order, are its list.

    ``part`` counts from 0; the first part opens the array and the last closes it. A code's
    part follows from its rank, which is counted in buckets of ``seq``, so a clinic of any size
    spreads over tasks.
    """
    newest = [F.col("seq").desc(), F.col("id")]
    bucket = -F.floor(F.col("seq") / part_codes)
    placed = rank_in_order(codes, ["store_id"], newest, bucket, "_rank").withColumn("part", F.floor((F.col("_rank") - 1) / part_codes))
    last = codes.groupBy("store_id").agg(F.floor((F.count("*") - 1) / part_codes).alias("_last"))
    parts = _export_items(placed, "store_id", "part").join(last, "store_id")
    opening = F.when(F.col("part") == 0, "[").otherwise(",")
    closing = F.when(F.col("part") == F.col("_last"), "]").otherwise("")
    return parts.select("store_id", "part", F.concat(opening, _joined_items(), closing).alias("payload"), F.size("_items").cast("long").alias("n_codes"))
