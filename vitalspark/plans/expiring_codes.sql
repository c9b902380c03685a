-- Codes active on 2024-04-01 00:00 UTC that expire within the following 48 hours.
SELECT
    store_id, id, code, patient_label, expires_at,
    (epoch_us(expires_at) - epoch_us(TIMESTAMP '2024-04-01 00:00:00')) / 3600000000.0 AS hours_left
FROM code_ledger
WHERE NOT revoked
  AND redeemed_at IS NULL
  AND expires_at > TIMESTAMP '2024-04-01 00:00:00'
  AND expires_at <= TIMESTAMP '2024-04-03 00:00:00'
