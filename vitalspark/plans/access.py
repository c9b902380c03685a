"""Jobs over the access-code ledger, redemption attempts and code snapshots.

Each job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame. Instants such as ``as_of`` are explicit arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.times import ts_lit
from vitalspark.operators import codes as C
from vitalspark.operators import sessions as S
from vitalspark.sources import sinks
from vitalspark.sources.payloads import load_code_lists, load_sessions
from vitalspark.sources.tables import as_instants, changes, read_table, read_unique

AS_OF = "2024-04-01 00:00:00"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_ledger")


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique(spark, folder, "redeem_attempts")


def decided_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return C.decide_redemptions(_attempts(spark, folder), _ledger(spark, folder))


# ---------------------------------------------------------------- reads and reports

def code_status_counts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per clinic, codes Active, Expired, Redeemed and Revoked at ``as_of``."""
    return C.status_counts(_ledger(spark, folder), ts_lit(as_of))


def codes_status(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The clinic's code list, newest first, with display status and expiry text."""
    return C.codes_status(_ledger(spark, folder), ts_lit(as_of))


def codes_redeemable(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Codes a patient could still redeem at ``as_of``."""
    return C.redeemable(_ledger(spark, folder), ts_lit(as_of)).select(
        "store_id", "id", "seq", "code", "expires_at"
    )


def expiring_codes(spark: SparkSession, folder: str, as_of: str = AS_OF, hours: int = 48) -> DataFrame:
    """Active codes expiring within the next ``hours``."""
    return C.expiring(_ledger(spark, folder), ts_lit(as_of), hours)


def code_clash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code strings shared by several codes of a clinic, and which one lookups reach."""
    return C.clash_report(_ledger(spark, folder))


def code_expiry_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return C.expiry_calendar(_ledger(spark, folder))


def code_issuance_daily(spark: SparkSession, folder: str) -> DataFrame:
    return C.issuance_daily(_ledger(spark, folder))


def time_to_redeem(spark: SparkSession, folder: str) -> DataFrame:
    return C.time_to_redeem_weekly(_ledger(spark, folder))


def code_reissue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic and week, patients who needed more than one code before a redemption succeeded."""
    return C.reissue_report(_ledger(spark, folder))


def time_to_redeem_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.time_to_redeem_quantiles(_ledger(spark, folder))


def code_ledger_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows breaking the ledger's rules, one row per problem."""
    return C.validate_ledger(_ledger(spark, folder))


def codes_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For each typed code, the newest ledger code with that string in the clinic."""
    return C.lookup(_attempts(spark, folder), _ledger(spark, folder)).select(
        "attempt_id", "store_id", "norm", "code_id", "code_seq"
    )


# ---------------------------------------------------------------- changes

def codes_revoke(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with the requested revocations applied."""
    revoked = C.revoke(_ledger(spark, folder), changes(spark, folder, "revoke"))
    return revoked.select("store_id", "id", "seq", "code", "revoked", "redeemed_at", "expires_at")


def codes_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger without the codes of purged clinics."""
    return C.purge(_ledger(spark, folder), changes(spark, folder, "purge")).select("store_id", "id", "seq", "code")


def redemption_marks(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """Consenting attempts whose typed code matches a code of the store, as marks on
    the newest code with that string."""
    hits = C.lookup(attempts.filter(F.col("consent")), codes).filter(F.col("code_id").isNotNull())
    return hits.select("store_id", F.col("code_id").alias("id"), F.col("attempted_at").alias("marked_at"))


def codes_mark_redeemed(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with redemption times stamped by id, with no eligibility check."""
    ledger = _ledger(spark, folder)
    marked = C.mark_redeemed(ledger, redemption_marks(_attempts(spark, folder), ledger))
    return marked.select("store_id", "id", "seq", "redeemed_at")


REDEEM_OUTCOME_COLUMNS = ["store_id", "attempt_id", "device_id", "code_id", "outcome", "attempted_at"]


def code_redeem_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every redemption attempt against the ledger."""
    return decided_attempts(spark, folder).select(*REDEEM_OUTCOME_COLUMNS)


def publish_redeem_batch(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Decide a batch of attempts once and write its three effects as new versions
    under ``out_root``: the outcomes, the ledger with each redeemed code stamped
    with its attempt time, and the sessions with one session upserted per device
    from its latest redeemed attempt.

    The decisions are checkpointed, so all three tables see the same outcomes
    even if an executor is lost while they are written.
    """
    sinks.use_checkpoints(spark)
    decided = decided_attempts(spark, folder).checkpoint(eager=True)
    won = decided.filter(F.col("outcome") == C.REDEEMED).select(
        "store_id", F.col("code_id").alias("id"), F.col("attempted_at").alias("marked_at")
    )
    stamped = C.mark_redeemed(_ledger(spark, folder), won).select(*C.LEDGER_COLUMNS)
    stored, _ = load_sessions(read_unique(spark, folder, "session_snapshots"))
    sessions = S.upsert(stored, S.from_redemptions(decided))
    return {
        "outcomes": sinks.write_snapshot(decided.select(*REDEEM_OUTCOME_COLUMNS), f"{out_root}/redeem_outcomes"),
        "ledger": sinks.write_snapshot(stamped, f"{out_root}/code_ledger"),
        "sessions": sinks.write_snapshot(sessions, f"{out_root}/sessions"),
    }


def apply_changes(ledger: DataFrame, code_changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Purges, then revocations, then the first successful redemption of each code."""
    decided = C.decide_redemptions(attempts, ledger)
    won = decided.filter(F.col("outcome") == C.REDEEMED).select(
        "store_id", F.col("code_id").alias("id"), F.col("attempted_at").alias("_won_at")
    )
    kept = C.purge(ledger, code_changes.filter(F.col("op") == "purge"))
    revoked = C.revoke(kept, code_changes.filter(F.col("op") == "revoke"))
    return revoked.join(won, ["store_id", "id"], "left").withColumn(
        "redeemed_at", F.coalesce(F.col("redeemed_at"), F.col("_won_at"))
    ).select(*C.LEDGER_COLUMNS)


def ledger_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The day's revocations, purges and redemptions applied as one new ledger."""
    return apply_changes(
        _ledger(spark, folder), read_unique(spark, folder, "code_changes"), _attempts(spark, folder)
    )


def publish_ledger_changes(spark: SparkSession, folder: str, ledger_root: str) -> str:
    """Write the changed ledger as a new version; readers switch to it only once
    it is completely written (``sinks.read_snapshot``)."""
    return sinks.write_snapshot(ledger_apply_changes(spark, folder), ledger_root)


def issue_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw issue request is read."""
    read = C.read_issue_requests(read_unique(spark, folder, "code_requests"))
    return read.select(
        "request_id", "store_id", "label", "days", "validity_ms", "label_defaulted",
        "days_defaulted", "days_raised", "rejected",
    )


def code_issue_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One new code per issue request, continuing each clinic's seq."""
    issued, _ = C.issue_codes(read_unique(spark, folder, "code_requests"), _ledger(spark, folder))
    return issued


def append_issued_codes(spark: SparkSession, folder: str, ledger_path: str, rejects_root: str) -> DataFrame:
    """Issue codes for the folder's requests against the ledger table at
    ``ledger_path`` and append them to it; requests with an out-of-range expiry
    are written to ``rejects_root`` instead.

    The random codes are checkpointed before the append, so a retried write
    appends the same codes and later reads see the codes that were handed out.
    """
    ledger = as_instants(spark.read.parquet(ledger_path))
    issued, rejected = C.issue_codes(read_unique(spark, folder, "code_requests"), ledger)
    sinks.append(issued.select(*C.LEDGER_COLUMNS), ledger_path)
    sinks.write_snapshot(rejected, rejects_root)
    return issued


# ---------------------------------------------------------------- snapshots

def code_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows parsed from stored browser code lists."""
    codes, _ = load_code_lists(read_table(spark, folder, "code_snapshots"))
    return codes


def code_snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored code lists, or elements of them, that cannot be read, kept for review instead of lost."""
    _, rejects = load_code_lists(read_table(spark, folder, "code_snapshots"))
    return rejects


def publish_code_snapshots(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Write the codes read from stored lists, and the unreadable payloads and
    elements with their store and reason, as new table versions."""
    codes, rejects = load_code_lists(read_table(spark, folder, "code_snapshots"))
    return {
        "codes": sinks.write_snapshot(codes, f"{out_root}/snapshot_codes"),
        "rejects": sinks.write_snapshot(rejects, f"{out_root}/snapshot_rejects"),
    }


def migrate_snapshots(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Browser-era lists appended to the ledger for stores the ledger lacks."""
    incoming = loaded.withColumn("patient_id", F.lit(None).cast("string")).join(
        ledger.select("store_id").distinct(), "store_id", "left_anti"
    )
    return ledger.select(*C.LEDGER_COLUMNS).unionByName(incoming.select(*C.LEDGER_COLUMNS))


def code_snapshot_migrate(spark: SparkSession, folder: str) -> DataFrame:
    return migrate_snapshots(_ledger(spark, folder), code_snapshot_load(spark, folder)).select(
        "store_id", "seq", "id", "code", "patient_id", "patient_label", "created_at", "expires_at",
        "revoked", "redeemed_at",
    )


def publish_migration(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Write the ledger merged with the browser-era lists, and the rejected
    payloads and elements, as new table versions."""
    codes, rejects = load_code_lists(read_table(spark, folder, "code_snapshots"))
    merged = migrate_snapshots(_ledger(spark, folder), codes)
    return {
        "ledger": sinks.write_snapshot(merged, f"{out_root}/code_ledger"),
        "rejects": sinks.write_snapshot(rejects, f"{out_root}/snapshot_rejects"),
    }


def code_ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each clinic's code list as one newest-first JSON array."""
    return C.export_lists(_ledger(spark, folder))


def code_ledger_export_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The same lists in parts, for clinics whose list is too long for one value."""
    return C.export_parts(_ledger(spark, folder))


def publish_ledger_export(spark: SparkSession, folder: str, export_root: str) -> str:
    """Write the export as a new version; the previous export stays current
    until the new one is completely written."""
    return sinks.write_snapshot(code_ledger_export(spark, folder), export_root)


# ---------------------------------------------------------------- attempt reports

def redemption_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return C.redemption_funnel(decided_attempts(spark, folder))


def code_guessing_devices(spark: SparkSession, folder: str) -> DataFrame:
    return C.guessing_devices(decided_attempts(spark, folder))
