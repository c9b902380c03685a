-- Device sessions from stored payloads that are strict JSON objects; redeemedAt read as ISO-8601 UTC.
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
)
SELECT store_id, device_id, code_id, patient_label, redeemed_at FROM sessions
