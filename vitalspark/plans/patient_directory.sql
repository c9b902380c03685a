-- Per roster patient: display status of their newest code (any clinic), distinct uploads and last upload event.
WITH newest AS (
    SELECT
        patient_id,
        CASE
            WHEN revoked THEN 'Revoked'
            WHEN redeemed_at IS NOT NULL THEN 'Redeemed'
            WHEN expires_at IS NULL OR TIMESTAMP '2024-04-01 00:00:00' >= expires_at THEN 'Expired'
            ELSE 'Active'
        END AS code_status
    FROM code_ledger
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, seq DESC) = 1
),
uploads AS (
    SELECT patient_id, count(DISTINCT upload_id) AS uploads, max(event_at) AS last_upload_at
    FROM upload_events
    GROUP BY patient_id
)
SELECT
    r.patient_id, r.store_id, r.display_label, n.code_status,
    coalesce(u.uploads, 0) AS uploads, u.last_upload_at
FROM patient_roster r
LEFT JOIN newest n ON n.patient_id = r.patient_id
LEFT JOIN uploads u ON u.patient_id = r.patient_id
