-- Ledger rows of clinics that no purge change names.
SELECT store_id, id, seq, code
FROM code_ledger
WHERE store_id NOT IN (SELECT store_id FROM code_changes WHERE op = 'purge')
