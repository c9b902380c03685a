-- Each clinic's codes newest first (by seq, then id on repeated seq) with display status at 2024-04-01 00:00 UTC and expiry text.
SELECT
    store_id,
    CAST(row_number() OVER (PARTITION BY store_id ORDER BY seq DESC, id) AS INTEGER) AS position,
    id,
    code,
    patient_label,
    strftime(expires_at, '%b %-d, %Y, %-I:%M %p') AS expiry_text,
    CASE
        WHEN revoked THEN 'Revoked'
        WHEN redeemed_at IS NOT NULL THEN 'Redeemed'
        WHEN expires_at IS NULL OR TIMESTAMP '2024-04-01 00:00:00' >= expires_at THEN 'Expired'
        ELSE 'Active'
    END AS status,
    NOT revoked AS can_revoke
FROM code_ledger
