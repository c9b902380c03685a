-- Codes a patient could still redeem on 2024-04-01 00:00 UTC (expiry exclusive).
SELECT store_id, id, seq, code, expires_at
FROM code_ledger
WHERE NOT revoked AND redeemed_at IS NULL AND expires_at > TIMESTAMP '2024-04-01 00:00:00'
