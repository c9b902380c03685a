-- The roster plus one row per requested patient it lacks: the request with the lowest (store_id, display_label),
-- enrolled at that store and label's earliest request.
WITH requests AS (
    SELECT DISTINCT request_id, patient_id, store_id, display_label, requested_at
    FROM enroll_requests
    WHERE patient_id NOT IN (SELECT patient_id FROM patient_roster)
),
chosen AS (
    SELECT patient_id, store_id, display_label
    FROM requests
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY store_id, display_label NULLS FIRST, request_id
    ) = 1
)
SELECT patient_id, store_id, display_label, enrolled_at FROM patient_roster
UNION ALL
SELECT
    c.patient_id, c.store_id, c.display_label,
    (SELECT min(q.requested_at) FROM requests q
     WHERE q.patient_id = c.patient_id AND q.store_id = c.store_id
       AND q.display_label IS NOT DISTINCT FROM c.display_label) AS enrolled_at
FROM chosen c
