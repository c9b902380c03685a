-- Each distinct enrollment request: already_enrolled, added (the request kept for a new patient) or superseded,
-- and whether the same patient was requested at another clinic.
WITH requests AS (
    SELECT DISTINCT request_id, patient_id, store_id, display_label FROM enroll_requests
),
ranked AS (
    SELECT
        *,
        patient_id IN (SELECT patient_id FROM patient_roster) AS on_roster,
        row_number() OVER (
            PARTITION BY patient_id ORDER BY store_id, display_label NULLS FIRST, request_id
        ) AS turn,
        count(DISTINCT store_id) OVER (PARTITION BY patient_id) AS stores
    FROM requests
)
SELECT
    request_id, patient_id, store_id,
    CASE WHEN on_roster THEN 'already_enrolled' WHEN turn = 1 THEN 'added' ELSE 'superseded' END AS outcome,
    stores > 1 AS other_store
FROM ranked
