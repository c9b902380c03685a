-- Roster patients without an unrevoked, unexpired code in their clinic, with the status of their newest code there.
WITH newest AS (
    SELECT
        patient_id, store_id,
        CASE
            WHEN revoked THEN 'Revoked'
            WHEN redeemed_at IS NOT NULL THEN 'Redeemed'
            WHEN expires_at IS NULL OR TIMESTAMP '2024-04-01 00:00:00' >= expires_at THEN 'Expired'
            ELSE 'Active'
        END AS last_code_status
    FROM code_ledger
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, store_id ORDER BY created_at DESC, seq DESC) = 1
)
SELECT r.patient_id, r.store_id, r.display_label, n.last_code_status
FROM patient_roster r
LEFT JOIN newest n ON n.patient_id = r.patient_id AND n.store_id = r.store_id
WHERE NOT EXISTS (
    SELECT 1 FROM code_ledger l
    WHERE l.patient_id = r.patient_id AND l.store_id = r.store_id
      AND NOT l.revoked AND l.expires_at > TIMESTAMP '2024-04-01 00:00:00'
)
