-- Codes from stored browser code lists: strict JSON arrays of objects only; elements that are null, lack a
-- boolean revoked or carry an unreadable redeemedAt are left out; seq = length - position.
WITH lists AS (
    SELECT store_id, payload, CAST(json_array_length(payload) AS BIGINT) AS n
    FROM code_snapshots
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
items AS (
    SELECT store_id, n, pos, json_extract(payload, '$[' || pos || ']') AS e
    FROM (SELECT store_id, payload, n, unnest(range(n)) AS pos FROM lists)
),
readable_lists AS (
    SELECT store_id FROM items GROUP BY store_id HAVING bool_and(json_type(e) IN ('OBJECT', 'NULL'))
),
accepted AS (
    SELECT store_id, n - pos AS seq, e, json_extract_string(e, '$.redeemedAt') AS redeemed_text
    FROM items
    WHERE store_id IN (SELECT store_id FROM readable_lists)
      AND json_type(e) = 'OBJECT'
      AND json_type(e, '$.revoked') = 'BOOLEAN'
)
SELECT
    store_id,
    seq,
    json_extract_string(e, '$.id') AS id,
    json_extract_string(e, '$.code') AS code,
    json_extract_string(e, '$.patientLabel') AS patient_label,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.createdAt'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
            THEN date_trunc('millisecond', CAST(TRY_CAST(json_extract_string(e, '$.createdAt') AS TIMESTAMPTZ) AS TIMESTAMP)) END AS created_at,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.expiresAt'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
            THEN date_trunc('millisecond', CAST(TRY_CAST(json_extract_string(e, '$.expiresAt') AS TIMESTAMPTZ) AS TIMESTAMP)) END AS expires_at,
    CAST(json_extract(e, '$.revoked') AS BOOLEAN) AS revoked,
    CASE WHEN regexp_full_match(redeemed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
            THEN date_trunc('millisecond', CAST(TRY_CAST(redeemed_text AS TIMESTAMPTZ) AS TIMESTAMP)) END AS redeemed_at
FROM accepted
WHERE coalesce(json_type(e, '$.redeemedAt'), 'NULL') = 'NULL'
   OR (json_type(e, '$.redeemedAt') = 'VARCHAR'
       AND CASE WHEN regexp_full_match(redeemed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN date_trunc('millisecond', CAST(TRY_CAST(redeemed_text AS TIMESTAMPTZ) AS TIMESTAMP)) END IS NOT NULL)
