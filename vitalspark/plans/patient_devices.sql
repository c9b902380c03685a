-- Per patient linked to a session's code: sessions, valid ones, clinics, latest session redemption.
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
)
SELECT
    l.patient_id,
    count(*) AS devices,
    count(*) FILTER (WHERE v.reason IS NULL) AS valid_devices,
    count(DISTINCT v.store_id) AS stores,
    max(v.redeemed_at) AS last_redeemed_at
FROM validated v
JOIN ledger l ON l.store_id = v.store_id AND l.id = v.code_id
WHERE l.patient_id IS NOT NULL
GROUP BY l.patient_id
