-- Per roster patient: codes issued to them in any clinic, redeemed, revoked, usable on 2024-04-01, last issue.
WITH counts AS (
    SELECT
        patient_id,
        count(*) AS issued,
        count(*) FILTER (WHERE redeemed_at IS NOT NULL) AS redeemed,
        count(*) FILTER (WHERE revoked) AS revoked,
        count(*) FILTER (
            WHERE NOT revoked AND redeemed_at IS NULL AND expires_at > TIMESTAMP '2024-04-01 00:00:00'
        ) AS usable,
        max(created_at) AS last_issued_at
    FROM code_ledger
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT
    r.patient_id, r.store_id,
    coalesce(c.issued, 0) AS issued,
    coalesce(c.redeemed, 0) AS redeemed,
    coalesce(c.revoked, 0) AS revoked,
    coalesce(c.usable, 0) AS usable,
    c.last_issued_at
FROM patient_roster r
LEFT JOIN counts c ON c.patient_id = r.patient_id
