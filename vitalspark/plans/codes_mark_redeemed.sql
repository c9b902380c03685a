-- Ledger with redeemed_at set to the latest consenting attempt whose typed code reaches the code.
WITH marks AS (
    SELECT DISTINCT attempt_id, store_id, attempted_at, upper(regexp_replace(raw_code, '[\x{0009}-\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]', '', 'g')) AS norm
    FROM redeem_attempts
    WHERE consent
),
newest AS (
    SELECT store_id, code, id
    FROM code_ledger
    QUALIFY row_number() OVER (PARTITION BY store_id, code ORDER BY seq DESC, id DESC) = 1
),
latest AS (
    SELECT n.store_id, n.id, max(m.attempted_at) AS marked_at
    FROM marks m
    JOIN newest n ON n.store_id = m.store_id AND n.code = m.norm
    GROUP BY n.store_id, n.id
)
SELECT l.store_id, l.id, l.seq, coalesce(k.marked_at, l.redeemed_at) AS redeemed_at
FROM code_ledger l
LEFT JOIN latest k ON k.store_id = l.store_id AND k.id = l.id
