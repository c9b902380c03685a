-- Codes issued per clinic and UTC day of creation, with later redemptions, revocations,
-- links to a patient and labels left at the default 'Patient'.
SELECT store_id,
       CAST(created_at AS DATE) AS day,
       count(*) AS issued,
       count(*) FILTER (WHERE redeemed_at IS NOT NULL) AS redeemed,
       count(*) FILTER (WHERE revoked) AS revoked,
       count(*) FILTER (WHERE patient_id IS NOT NULL) AS linked,
       count(*) FILTER (WHERE patient_label = 'Patient') AS default_label
FROM code_ledger
GROUP BY store_id, CAST(created_at AS DATE)
