-- One row per ledger row and each rule it breaks.
WITH checked AS (
    SELECT
        store_id, seq, id,
        [
            CASE WHEN expires_at IS NULL THEN 'null_expiry' END,
            CASE WHEN NOT coalesce(regexp_full_match(code, 'SC-[ABCDEFGHJKLMNPQRSTUVWXYZ23456789]{4}-[ABCDEFGHJKLMNPQRSTUVWXYZ23456789]{4}'), false)
                THEN 'bad_code' END,
            CASE WHEN expires_at < created_at THEN 'expiry_before_creation' END,
            CASE WHEN redeemed_at >= expires_at THEN 'redeemed_after_expiry' END,
            CASE WHEN redeemed_at < created_at THEN 'redeemed_before_creation' END,
            CASE WHEN revoked AND redeemed_at IS NOT NULL THEN 'revoked_and_redeemed' END,
            CASE WHEN count(*) OVER (PARTITION BY store_id, code) > 1 THEN 'duplicate_code' END,
            CASE WHEN count(*) OVER (PARTITION BY store_id, id) > 1 THEN 'duplicate_id' END,
            CASE WHEN count(*) OVER (PARTITION BY store_id, seq) > 1 THEN 'duplicate_seq' END
        ] AS problems
    FROM code_ledger
)
SELECT store_id, seq, id, problem
FROM (SELECT store_id, seq, id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
