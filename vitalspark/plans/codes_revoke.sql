-- Ledger with revoked set on every code named by a revoke change of its clinic.
SELECT
    l.store_id, l.id, l.seq, l.code,
    l.revoked OR r.code_id IS NOT NULL AS revoked,
    l.redeemed_at, l.expires_at
FROM code_ledger l
LEFT JOIN (SELECT DISTINCT store_id, code_id FROM code_changes WHERE op = 'revoke') r
  ON r.store_id = l.store_id AND r.code_id = l.id
