-- Per clinic and UTC day of the attempt: attempts by outcome of the redeem batch, and distinct devices.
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
)
SELECT
    store_id,
    CAST(attempted_at AS DATE) AS day,
    count(*) AS attempts,
    count(*) FILTER (WHERE outcome = 'consent_required') AS consent_required,
    count(*) FILTER (WHERE outcome = 'not_found') AS not_found,
    count(*) FILTER (WHERE outcome = 'no_longer_valid') AS no_longer_valid,
    count(*) FILTER (WHERE outcome = 'redeemed') AS redeemed,
    count(DISTINCT device_id) AS devices
FROM outcomes
GROUP BY store_id, CAST(attempted_at AS DATE)
