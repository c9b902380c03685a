-- Per clinic with stored sessions: devices, unreadable payloads, and loaded sessions by validation reason.
WITH snapshots AS (
    SELECT DISTINCT store_id, device_id, payload FROM session_snapshots
),
objects AS (
    SELECT store_id, device_id, payload
    FROM snapshots
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
sessions AS (
    SELECT
        store_id,
        device_id,
        json_extract_string(payload, '$.codeId') AS code_id,
        json_extract_string(payload, '$.patientLabel') AS patient_label,
        CASE WHEN regexp_full_match(
            json_extract_string(payload, '$.redeemedAt'),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?'
        ) THEN date_trunc('millisecond', CAST(TRY_CAST(json_extract_string(payload, '$.redeemedAt') AS TIMESTAMPTZ) AS TIMESTAMP))
        END AS redeemed_at
    FROM objects
),
ledger AS (
    SELECT *
    FROM code_ledger
    QUALIFY row_number() OVER (PARTITION BY store_id, id ORDER BY seq DESC) = 1
),
validated AS (
    SELECT
        s.*,
        CASE
            WHEN s.code_id IS NULL OR s.code_id = '' THEN 'no_code_id'
            WHEN l.id IS NULL THEN 'code_missing'
            WHEN l.revoked THEN 'revoked'
            WHEN l.redeemed_at IS NULL THEN 'not_redeemed'
            WHEN l.expires_at IS NULL OR TIMESTAMP '2024-04-01 00:00:00' >= l.expires_at THEN 'expired'
        END AS reason
    FROM sessions s
    LEFT JOIN ledger l ON l.store_id = s.store_id AND l.id = s.code_id
),
devices AS (
    SELECT store_id, count(DISTINCT device_id) AS devices FROM session_snapshots GROUP BY store_id
),
by_reason AS (
    SELECT
        store_id,
        count(*) AS loaded,
        count(*) FILTER (WHERE reason IS NULL) AS valid,
        count(*) FILTER (WHERE reason = 'no_code_id') AS no_code_id,
        count(*) FILTER (WHERE reason = 'code_missing') AS code_missing,
        count(*) FILTER (WHERE reason = 'revoked') AS revoked,
        count(*) FILTER (WHERE reason = 'not_redeemed') AS not_redeemed,
        count(*) FILTER (WHERE reason = 'expired') AS expired
    FROM validated
    GROUP BY store_id
)
SELECT
    d.store_id,
    d.devices,
    d.devices - coalesce(b.loaded, 0) AS unreadable,
    coalesce(b.valid, 0) AS valid,
    coalesce(b.no_code_id, 0) AS no_code_id,
    coalesce(b.code_missing, 0) AS code_missing,
    coalesce(b.revoked, 0) AS revoked,
    coalesce(b.not_redeemed, 0) AS not_redeemed,
    coalesce(b.expired, 0) AS expired
FROM devices d
LEFT JOIN by_reason b ON b.store_id = d.store_id
