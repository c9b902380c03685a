-- Ledger after purges, then revocations, then the redeem batch's successful attempts stamped on unredeemed codes.
WITH outcomes AS (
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
won AS (
    SELECT store_id, code_id, min(attempted_at) AS won_at
    FROM outcomes
    WHERE outcome = 'redeemed'
    GROUP BY store_id, code_id
),
revocations AS (
    SELECT DISTINCT store_id, code_id FROM code_changes WHERE op = 'revoke'
)
SELECT
    l.store_id, l.id, l.seq, l.code, l.patient_id, l.patient_label, l.created_at, l.expires_at,
    l.revoked OR r.code_id IS NOT NULL AS revoked,
    coalesce(l.redeemed_at, w.won_at) AS redeemed_at
FROM code_ledger l
LEFT JOIN revocations r ON r.store_id = l.store_id AND r.code_id = l.id
LEFT JOIN won w ON w.store_id = l.store_id AND w.code_id = l.id
WHERE l.store_id NOT IN (SELECT store_id FROM code_changes WHERE op = 'purge')
