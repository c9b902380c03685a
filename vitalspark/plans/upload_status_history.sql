-- Each upload with the patient and status of its highest seq, its distinct events and first
-- event time, ranked newest first within the patient.
WITH ev AS (SELECT DISTINCT ON (seq) * FROM upload_events),
u AS (
  SELECT upload_id,
         arg_max(patient_id, seq) AS patient_id,
         min(event_at) AS first_event_at,
         arg_max(status, seq) AS status,
         count(DISTINCT seq) AS n_events
  FROM ev
  GROUP BY upload_id
)
SELECT upload_id, patient_id, first_event_at, status, n_events,
       CAST(row_number() OVER (PARTITION BY patient_id
                               ORDER BY first_event_at DESC NULLS LAST, upload_id ASC) AS INTEGER) AS position
FROM u
