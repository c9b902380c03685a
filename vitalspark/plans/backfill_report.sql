-- Uploads exported 14 or more whole days after their latest valid sample end, per patient and UTC export month.
WITH typed AS (
    SELECT
        upload_id,
        patient_id,
        source_name AS source,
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
        CASE WHEN substr(start_date, -5, 1) = '-' THEN -1 ELSE 1 END
            * (TRY_CAST(substr(start_date, -4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_date, -2, 2) AS INTEGER))
            AS utc_offset_min,
        CASE WHEN regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(value AS DOUBLE) END AS number,
        CASE value
            WHEN 'HKCategoryValueSleepAnalysisAsleepCore' THEN 'asleep'
            WHEN 'HKCategoryValueSleepAnalysisAsleepDeep' THEN 'asleep'
            WHEN 'HKCategoryValueSleepAnalysisAsleepREM' THEN 'asleep'
            WHEN 'HKCategoryValueSleepAnalysisAsleepUnspecified' THEN 'asleep'
            WHEN 'HKCategoryValueSleepAnalysisAsleep' THEN 'asleep'
            WHEN 'HKCategoryValueSleepAnalysisInBed' THEN 'in_bed'
            WHEN 'HKCategoryValueSleepAnalysisAwake' THEN 'awake'
        END AS sleep_category,
        CASE WHEN regexp_full_match(export_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
            THEN CAST(try_strptime(export_date, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) END AS exported_at
    FROM health_records
),
valid AS (
    SELECT
        upload_id, patient_id, source, metric, start_at, end_at, utc_offset_min, exported_at,
        CASE WHEN metric <> 'sleep' THEN number END AS value,
        CASE WHEN metric = 'sleep' THEN sleep_category END AS category
    FROM typed
    WHERE metric IS NOT NULL
      AND start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at
      AND CASE WHEN metric = 'sleep' THEN sleep_category IS NOT NULL ELSE number IS NOT NULL END
),
samples AS (
    SELECT patient_id, upload_id, source, metric, start_at, end_at, utc_offset_min, value, category
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, metric, source, start_at, end_at, value, category
        ORDER BY upload_id, utc_offset_min
    ) = 1
),
per_upload AS (
    SELECT
        t.upload_id,
        min(t.patient_id) AS patient_id,
        max(t.exported_at) AS exported_at,
        (SELECT max(v.end_at) FROM valid v WHERE v.upload_id = t.upload_id) AS last_end,
        (SELECT count(*) FROM valid v WHERE v.upload_id = t.upload_id) AS valid_rows
    FROM typed t
    GROUP BY t.upload_id
),
lagged AS (
    SELECT *, CAST(floor((epoch_us(exported_at) - epoch_us(last_end)) / 86400000000.0) AS INTEGER) AS lag_days
    FROM per_upload
)
SELECT
    patient_id,
    date_trunc('month', CAST(exported_at AS DATE))::DATE AS export_month,
    count(*) AS backfills,
    max(lag_days) AS max_lag_days,
    sum(valid_rows) AS samples
FROM lagged
WHERE lag_days >= 14
GROUP BY ALL
