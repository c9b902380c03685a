"""Browser-stored JSON payloads: code lists and device sessions.

Parsing happens on the JVM with Spark's VARIANT type. ``try_parse_json`` rejects
single quotes, truncation and non-JSON; it tolerates trailing text, so a
payload is parsed as the first element of ``[payload,0]`` and as the one field
of an object. No text that follows a value fits into both, so both parse only
when the payload is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.times import parse_iso


def _with_variant(df: DataFrame, payload: str) -> DataFrame:
    staged = df.withColumn("_payload", F.col(payload))
    staged = staged.withColumn("_wrapped", F.expr("try_parse_json(concat('[', _payload, ',0]'))"))
    alone = F.expr("try_parse_json(concat('{\"v\":', _payload, '}'))").isNotNull()
    arr = F.expr("try_variant_get(_wrapped, '$', 'array<variant>')")
    return staged.withColumn(
        "_v", F.when(F.col("_payload").isNotNull() & alone & (F.size(arr) == 2), F.expr("variant_get(_wrapped, '$[0]')"))
    ).drop("_payload", "_wrapped")


def _kind(v: str) -> Column:
    """OBJECT, ARRAY, VOID (JSON null) or a scalar type name."""
    return F.split(F.expr(f"schema_of_variant({v})"), "<")[0]


def _field(v: str, path: str, typ: str = "string") -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{typ}')")


# ---------------------------------------------------------------- code lists

CODE_REJECT_PAYLOAD = ("missing", "not_json", "not_array", "scalar_element")
CODE_REJECT_ELEMENT = ("null_element", "revoked_not_boolean", "bad_redeemed_at")


def load_code_lists(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(codes, rejects) from ``(store_id, payload)`` code lists, newest first.

    A payload that is missing, not strict JSON, not an array, or holds a scalar
    element gives no rows. An element that is null, lacks a boolean ``revoked``
    or has a ``redeemedAt`` that is neither null nor ISO-8601 text is rejected.
    ``seq`` = array length - position, so the first (newest) element is highest.
    """
    staged = _with_variant(snapshots, "payload")
    items = F.expr("try_variant_get(_v, '$', 'array<variant>')")
    staged = staged.withColumn("_items", F.when(_kind("_v") == "ARRAY", items))
    staged = staged.withColumn(
        "_kinds", F.transform("_items", lambda e: F.split(F.schema_of_variant(e), "<")[0])
    )
    has_scalar = F.exists("_kinds", lambda k: (k != "OBJECT") & (k != "VOID"))
    payload_reason = (
        F.when(F.col("payload").isNull() | (F.trim("payload") == ""), F.lit("missing"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(F.col("_items").isNull(), F.lit("not_array"))
        .when(has_scalar, F.lit("scalar_element"))
    )
    staged = staged.withColumn("_reason", payload_reason)
    bad_payloads = staged.filter(F.col("_reason").isNotNull()).select(
        "store_id", F.lit(None).cast("long").alias("position"), F.col("payload").alias("raw"),
        F.col("_reason").alias("reason"),
    )
    good = staged.filter(F.col("_reason").isNull()).select(
        "store_id", F.size("_items").alias("_n"), F.posexplode("_items").alias("_pos", "_e")
    )
    revoked_kind = F.split(F.schema_of_variant(F.expr("variant_get(_e, '$.revoked')")), "<")[0]
    redeemed_raw = F.expr("variant_get(_e, '$.redeemedAt')")
    redeemed_kind = F.split(F.schema_of_variant(redeemed_raw), "<")[0]
    redeemed_text = _field("_e", "$.redeemedAt")
    elements = good.select(
        "store_id", "_pos", "_e",
        (F.col("_n") - F.col("_pos")).cast("long").alias("seq"),
        F.when(F.split(F.schema_of_variant("_e"), "<")[0] == "VOID", F.lit("null_element"))
        .when(revoked_kind.isNull() | (revoked_kind != "BOOLEAN"), F.lit("revoked_not_boolean"))
        .when(redeemed_raw.isNotNull() & (redeemed_kind != "VOID")
              & ((redeemed_kind != "STRING") | parse_iso(redeemed_text).isNull()),
              F.lit("bad_redeemed_at"))
        .alias("_reason"),
    )
    bad_elements = elements.filter(F.col("_reason").isNotNull()).select(
        "store_id", F.col("_pos").cast("long").alias("position"), F.to_json("_e").alias("raw"),
        F.col("_reason").alias("reason"),
    )
    codes = elements.filter(F.col("_reason").isNull()).select(
        "store_id", "seq",
        _field("_e", "$.id").alias("id"),
        _field("_e", "$.code").alias("code"),
        _field("_e", "$.patientLabel").alias("patient_label"),
        parse_iso(_field("_e", "$.createdAt")).alias("created_at"),
        parse_iso(_field("_e", "$.expiresAt")).alias("expires_at"),
        _field("_e", "$.revoked", "boolean").alias("revoked"),
        parse_iso(redeemed_text).alias("redeemed_at"),
    )
    return codes, bad_payloads.unionByName(bad_elements)


# ---------------------------------------------------------------- sessions

def load_sessions(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions, unreadable) from ``(store_id, device_id, payload)``.

    Only a strict JSON object loads; ``{}`` or ``{"codeId":""}`` still load and
    fail validation later. ``redeemedAt`` that is absent or unreadable is null.
    """
    staged = _with_variant(snapshots, "payload").withColumn("_kind", _kind("_v"))
    is_object = F.coalesce(F.col("_kind") == "OBJECT", F.lit(False))
    sessions = staged.filter(is_object).select(
        "store_id", "device_id",
        _field("_v", "$.codeId").alias("code_id"),
        _field("_v", "$.patientLabel").alias("patient_label"),
        parse_iso(_field("_v", "$.redeemedAt")).alias("redeemed_at"),
    )
    unreadable = staged.filter(~is_object).select(
        "store_id", "device_id", "payload",
        F.when(F.col("payload").isNull() | (F.trim("payload") == ""), F.lit("missing"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .otherwise(F.lit("not_object")).alias("reason"),
    )
    return sessions, unreadable
