-- Per upload that ended failed, the patient's next upload that ended processed, and the hours between.
WITH events AS (
    SELECT DISTINCT * FROM upload_events
),
ends AS (
    SELECT
        upload_id,
        list(patient_id ORDER BY seq DESC)[1] AS patient_id,
        list(status ORDER BY seq DESC)[1] AS final_status,
        list(event_at ORDER BY seq DESC)[1] AS final_at,
        min(event_at) AS first_at
    FROM events
    GROUP BY upload_id
),
failed AS (
    SELECT upload_id, patient_id, final_at AS failed_at
    FROM ends
    WHERE final_status = 'failed' AND final_at IS NOT NULL
),
successes AS (
    SELECT upload_id, patient_id, first_at
    FROM ends
    WHERE final_status = 'processed' AND first_at IS NOT NULL
),
candidates AS (
    SELECT
        f.upload_id, f.patient_id, f.failed_at,
        s.upload_id AS next_upload_id, s.first_at AS next_received_at,
        row_number() OVER (PARTITION BY f.upload_id ORDER BY s.first_at, s.upload_id) AS pick
    FROM failed f
    LEFT JOIN successes s
        ON s.patient_id IS NOT DISTINCT FROM f.patient_id AND s.first_at >= f.failed_at
)
SELECT
    upload_id, patient_id, failed_at, next_upload_id, next_received_at,
    (epoch_us(next_received_at) - epoch_us(failed_at)) / 3600000000.0 AS lag_hours
FROM candidates
WHERE pick = 1
