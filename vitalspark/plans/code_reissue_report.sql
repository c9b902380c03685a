-- Per clinic and Monday of each patient's first redemption: patients who redeemed, those who had more
-- than one code up to the first redeemed one (by seq), and the extra codes.
WITH first_redeemed AS (
    SELECT store_id, patient_id, redeemed_at, seq
    FROM code_ledger
    WHERE patient_id IS NOT NULL AND redeemed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, patient_id ORDER BY redeemed_at, seq) = 1
),
needed AS (
    SELECT f.store_id, f.patient_id, f.redeemed_at, count(*) AS codes
    FROM first_redeemed f
    JOIN code_ledger l ON l.store_id = f.store_id AND l.patient_id = f.patient_id AND l.seq <= f.seq
    GROUP BY f.store_id, f.patient_id, f.redeemed_at
)
SELECT
    store_id,
    date_trunc('week', CAST(redeemed_at AS DATE))::DATE AS week_start,
    count(*) AS patients_redeemed,
    count(*) FILTER (WHERE codes > 1) AS patients_reissued,
    sum(codes - 1) AS extra_codes
FROM needed
GROUP BY store_id, date_trunc('week', CAST(redeemed_at AS DATE))::DATE
