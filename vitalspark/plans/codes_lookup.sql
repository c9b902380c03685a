-- For each attempt, the newest ledger code of its clinic whose string equals the typed code,
-- upper-cased with JavaScript white space removed.
WITH attempts AS (
    SELECT DISTINCT
        attempt_id,
        store_id,
        upper(regexp_replace(
            raw_code,
            '[\x{0009}-\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]',
            '', 'g'
        )) AS norm
    FROM redeem_attempts
),
newest AS (
    SELECT store_id, code, id, seq
    FROM code_ledger
    QUALIFY row_number() OVER (PARTITION BY store_id, code ORDER BY seq DESC, id DESC) = 1
)
SELECT a.attempt_id, a.store_id, a.norm, n.id AS code_id, n.seq AS code_seq
FROM attempts a
LEFT JOIN newest n ON n.store_id = a.store_id AND n.code = a.norm
