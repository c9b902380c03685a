-- Per upload in both tables: latest export instant, first received event, and the seconds between.
WITH exports AS (
    SELECT
        upload_id,
        min(patient_id) AS patient_id,
        max(CASE WHEN regexp_full_match(export_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
            THEN CAST(try_strptime(export_date, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) END) AS exported_at
    FROM health_records
    GROUP BY upload_id
),
received AS (
    SELECT upload_id, min(event_at) AS received_at
    FROM upload_events
    WHERE status = 'received' AND event_at IS NOT NULL
    GROUP BY upload_id
)
SELECT
    e.upload_id, e.patient_id, e.exported_at, r.received_at,
    (epoch_us(r.received_at) - epoch_us(e.exported_at)) // 1000000 AS lag_seconds
FROM exports e
JOIN received r ON r.upload_id = e.upload_id
WHERE e.exported_at IS NOT NULL
