-- Circular spread of local sleep midpoints over nights n-6..n (null under 3 nights or when R = 0).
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
asleep AS (
    SELECT patient_id, start_at, end_at, utc_offset_min
    FROM samples
    WHERE metric = 'sleep' AND category = 'asleep'
),
islands AS (
    SELECT
        *,
        sum(starts_island) OVER (PARTITION BY patient_id ORDER BY start_at, end_at ROWS UNBOUNDED PRECEDING) AS island
    FROM (
        SELECT
            *,
            CASE WHEN start_at <= max(end_at) OVER (
                PARTITION BY patient_id ORDER BY start_at, end_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) THEN 0 ELSE 1 END AS starts_island
        FROM asleep
    )
),
merged AS (
    SELECT
        patient_id,
        min(start_at) AS start_at,
        max(end_at) AS end_at,
        list(utc_offset_min ORDER BY start_at, end_at, utc_offset_min)[1] AS utc_offset_min
    FROM islands
    GROUP BY patient_id, island
),
nights AS (
    SELECT
        patient_id,
        CAST(start_at + to_minutes(utc_offset_min + 720) AS DATE) AS night,
        min(start_at) AS onset,
        max(end_at) AS wake,
        sum(epoch_us(end_at) - epoch_us(start_at)) / 60000000.0 AS minutes_asleep,
        list(utc_offset_min ORDER BY start_at, end_at, utc_offset_min)[1] AS utc_offset_min
    FROM merged
    GROUP BY ALL
),
angles AS (
    SELECT
        patient_id,
        night,
        (((epoch_us(onset) + (epoch_us(wake) - epoch_us(onset)) // 2 + CAST(utc_offset_min AS BIGINT) * 60000000) / 60000000.0) % 1440 + 1440) % 1440
            * 2 * pi() / 1440 AS angle
    FROM nights
),
windows AS (
    SELECT
        a.patient_id, a.night,
        count(*) AS n,
        least(1.0, sqrt(avg(sin(b.angle)) ^ 2 + avg(cos(b.angle)) ^ 2)) AS r
    FROM angles a
    JOIN angles b ON b.patient_id = a.patient_id AND b.night BETWEEN a.night - 6 AND a.night
    GROUP BY a.patient_id, a.night
)
SELECT
    patient_id, night, CAST(n AS INTEGER) AS nights,
    CASE WHEN n >= 3 AND r > 0 THEN 1440 / (2 * pi()) * sqrt(-2 * ln(r)) END AS spread_min
FROM windows
