-- Per clinic, codes by display status at 2024-04-01 00:00:00 UTC.
-- Precedence: Revoked, Redeemed, Expired (null expiry or as_of >= expires_at), Active.
WITH s AS (
  SELECT store_id,
         CASE WHEN revoked THEN 'Revoked'
              WHEN redeemed_at IS NOT NULL THEN 'Redeemed'
              WHEN expires_at IS NULL OR TIMESTAMP '2024-04-01 00:00:00' >= expires_at THEN 'Expired'
              ELSE 'Active' END AS status
  FROM code_ledger
)
SELECT store_id,
       count(*) FILTER (WHERE status = 'Active') AS active,
       count(*) FILTER (WHERE status = 'Expired') AS expired,
       count(*) FILTER (WHERE status = 'Redeemed') AS redeemed,
       count(*) FILTER (WHERE status = 'Revoked') AS revoked,
       count(*) AS total
FROM s
GROUP BY store_id
