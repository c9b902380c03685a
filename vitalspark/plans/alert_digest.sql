-- Per clinic, day and rule: distinct roster patients alerted and the most extreme ratio in the rule's direction.
WITH alerts AS (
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
            sum(epoch_us(end_at) - epoch_us(start_at)) / 60000000.0 AS minutes_asleep
        FROM merged
        GROUP BY ALL
    ),
    daily AS (
        SELECT
            patient_id,
            metric,
            CAST(start_at + to_minutes(utc_offset_min) AS DATE) AS day,
            CASE WHEN metric = 'steps' THEN sum(value) ELSE avg(value) END AS value
        FROM samples
        WHERE metric IN ('hrv', 'resting_hr', 'steps')
        GROUP BY patient_id, metric, CAST(start_at + to_minutes(utc_offset_min) AS DATE)
    ),
    metric_values AS (
        SELECT patient_id, metric, day, value FROM daily
        UNION ALL
        SELECT patient_id, 'sleep', night, minutes_asleep FROM nights
    ),
    baselines AS (
        SELECT
            d.patient_id, d.metric, d.day, d.value,
            CASE WHEN count(o.value) >= 5 THEN avg(o.value) END AS baseline
        FROM metric_values d
        LEFT JOIN metric_values o
          ON o.patient_id = d.patient_id AND o.metric = d.metric AND o.day BETWEEN d.day - 28 AND d.day - 1
        GROUP BY d.patient_id, d.metric, d.day, d.value
    )
    SELECT
        b.patient_id, b.day, r.rule_id, r.direction, b.metric, b.value, b.baseline, b.value / b.baseline AS ratio_observed
    FROM baselines b
    JOIN alert_rules r ON r.metric = b.metric
    WHERE b.baseline IS NOT NULL AND b.baseline <> 0
      AND ((r.direction = 'below' AND b.value / b.baseline < r.ratio)
        OR (r.direction = 'above' AND b.value / b.baseline > r.ratio))
)
SELECT
    p.store_id, a.day, a.rule_id,
    count(DISTINCT a.patient_id) AS patients,
    CASE WHEN min(a.direction) = 'below' THEN min(a.ratio_observed) ELSE max(a.ratio_observed) END AS worst_ratio
FROM alerts a
JOIN patient_roster p ON p.patient_id = a.patient_id
GROUP BY p.store_id, a.day, a.rule_id
