-- Stored sessions replaced, device by device, by the latest session a redeemed attempt opens.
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
outcomes AS (
    WITH attempts AS (
        SELECT DISTINCT
            attempt_id, store_id, device_id, consent, attempted_at,
            upper(regexp_replace(raw_code, '[\x{0009}-\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]', '', 'g')) AS norm
        FROM redeem_attempts
    ),
    newest AS (
        SELECT *
        FROM code_ledger
        QUALIFY row_number() OVER (PARTITION BY store_id, code ORDER BY seq DESC, id DESC) = 1
    ),
    checked AS (
        SELECT
            a.*,
            n.id AS matched_id,
            CASE
                WHEN NOT a.consent THEN 'consent_required'
                WHEN n.id IS NULL THEN 'not_found'
                WHEN n.revoked OR n.redeemed_at IS NOT NULL OR n.expires_at IS NULL OR a.attempted_at >= n.expires_at
                    THEN 'no_longer_valid'
            END AS settled
        FROM attempts a
        LEFT JOIN newest n ON n.store_id = a.store_id AND n.code = a.norm
    ),
    ranked AS (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY store_id, matched_id, settled IS NULL ORDER BY attempted_at, attempt_id
            ) AS turn
        FROM checked
    )
    SELECT
        store_id,
        attempt_id,
        device_id,
        CASE WHEN consent THEN matched_id END AS code_id,
        coalesce(settled, CASE WHEN turn = 1 THEN 'redeemed' ELSE 'no_longer_valid' END) AS outcome,
        attempted_at
    FROM ranked
),
opened AS (
    SELECT o.store_id, o.device_id, o.code_id, l.patient_label, o.attempted_at AS redeemed_at
    FROM outcomes o
    JOIN (
        SELECT * FROM code_ledger
        QUALIFY row_number() OVER (PARTITION BY store_id, id ORDER BY seq DESC) = 1
    ) l ON l.store_id = o.store_id AND l.id = o.code_id
    WHERE o.outcome = 'redeemed'
    QUALIFY row_number() OVER (PARTITION BY o.store_id, o.device_id ORDER BY o.attempted_at DESC, o.attempt_id DESC) = 1
)
SELECT store_id, device_id, code_id, patient_label, redeemed_at FROM opened
UNION ALL
SELECT s.store_id, s.device_id, s.code_id, s.patient_label, s.redeemed_at
FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM opened o WHERE o.store_id = s.store_id AND o.device_id = s.device_id)
