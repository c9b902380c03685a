-- Per roster clinic and every day from 2024-03-04 to 2024-03-31: samples of its patients by local day.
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
        END AS sleep_category
    FROM health_records
),
valid AS (
    SELECT
        upload_id, patient_id, source, metric, start_at, end_at, utc_offset_min,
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
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-04', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
),
per_day AS (
    SELECT r.store_id, CAST(s.start_at + to_minutes(s.utc_offset_min) AS DATE) AS day, count(*) AS samples
    FROM samples s
    JOIN patient_roster r ON r.patient_id = s.patient_id
    GROUP BY ALL
)
SELECT c.store_id, d.day, strftime(d.day, '%a') AS weekday, coalesce(p.samples, 0) AS samples
FROM (SELECT DISTINCT store_id FROM patient_roster) c
CROSS JOIN days d
LEFT JOIN per_day p ON p.store_id = c.store_id AND p.day = d.day
