-- Unused codes (not revoked, never redeemed, with an expiry) per clinic and UTC expiry day,
-- and how many of them were created in the same Monday-based week as they expire.
SELECT store_id,
       CAST(expires_at AS DATE) AS day,
       count(*) AS expiring,
       count(*) FILTER (WHERE date_trunc('week', created_at) = date_trunc('week', expires_at)) AS issued_same_week
FROM code_ledger
WHERE NOT revoked AND redeemed_at IS NULL AND expires_at IS NOT NULL
GROUP BY store_id, CAST(expires_at AS DATE)
