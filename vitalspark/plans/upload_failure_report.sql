-- Uploads that failed, were partial, or were only ever received, with retries and time to final status.
WITH events AS (
    SELECT DISTINCT * FROM upload_events
),
per_upload AS (
    SELECT
        upload_id,
        list(patient_id ORDER BY seq DESC)[1] AS patient_id,
        list(status ORDER BY seq DESC)[1] AS final_status,
        list(event_at ORDER BY seq DESC)[1] AS final_at,
        min(event_at) AS first_at,
        count(*) FILTER (WHERE status = 'failed') AS failures,
        count(*) FILTER (WHERE status = 'received') AS receipts,
        bool_or(status IN ('failed', 'partial')) AS troubled,
        bool_and(status = 'received') AS only_received
    FROM events
    GROUP BY upload_id
)
SELECT
    upload_id, patient_id, final_status, failures, receipts,
    (epoch_us(final_at) - epoch_us(first_at)) / 3600000000.0 AS hours_to_final,
    final_status = 'processed' AS recovered
FROM per_upload
WHERE troubled OR only_received
