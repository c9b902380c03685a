-- Per upload: all rows, and rows by validation outcome (valid, skipped type, bad date, bad order, bad value).
WITH typed AS (
    SELECT
        upload_id,
        patient_id,
        CASE record_type
            WHEN 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN' THEN 'hrv'
            WHEN 'HKQuantityTypeIdentifierRestingHeartRate' THEN 'resting_hr'
            WHEN 'HKQuantityTypeIdentifierStepCount' THEN 'steps'
            WHEN 'HKCategoryTypeIdentifierSleepAnalysis' THEN 'sleep'
        END AS metric,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
            THEN CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) END AS start_at,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
            THEN CAST(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) END AS end_at,
        coalesce(regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS plain_number,
        value IN (
            'HKCategoryValueSleepAnalysisAsleepCore', 'HKCategoryValueSleepAnalysisAsleepDeep',
            'HKCategoryValueSleepAnalysisAsleepREM', 'HKCategoryValueSleepAnalysisAsleepUnspecified',
            'HKCategoryValueSleepAnalysisAsleep', 'HKCategoryValueSleepAnalysisInBed',
            'HKCategoryValueSleepAnalysisAwake'
        ) AS sleep_name
    FROM health_records
),
judged AS (
    SELECT
        upload_id,
        patient_id,
        CASE
            WHEN metric IS NULL THEN 'skipped'
            WHEN start_at IS NULL OR end_at IS NULL THEN 'bad_date'
            WHEN end_at < start_at THEN 'bad_order'
            WHEN metric = 'sleep' AND NOT coalesce(sleep_name, false) THEN 'bad_value'
            WHEN metric <> 'sleep' AND NOT plain_number THEN 'bad_value'
            ELSE 'valid'
        END AS outcome
    FROM typed
)
SELECT
    upload_id,
    min(patient_id) AS patient_id,
    count(*) AS "rows",
    count(*) FILTER (WHERE outcome = 'valid') AS valid,
    count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
    count(*) FILTER (WHERE outcome = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE outcome = 'bad_order') AS bad_order,
    count(*) FILTER (WHERE outcome = 'bad_value') AS bad_value
FROM judged
GROUP BY upload_id
