-- Per clinic and Monday of the UTC creation date: hours from issue to redemption of redeemed, unrevoked codes.
WITH waits AS (
    SELECT
        store_id,
        date_trunc('week', CAST(created_at AS DATE))::DATE AS week_start,
        (epoch_us(redeemed_at) - epoch_us(created_at)) / 3600000000.0 AS wait_hours,
        expires_at IS NULL OR redeemed_at >= expires_at AS after_expiry
    FROM code_ledger
    WHERE redeemed_at IS NOT NULL AND NOT revoked
)
SELECT
    store_id, week_start, count(*) AS codes,
    avg(wait_hours) AS mean_hours, min(wait_hours) AS min_hours, max(wait_hours) AS max_hours,
    count(*) FILTER (WHERE after_expiry) AS after_expiry
FROM waits
GROUP BY store_id, week_start
