-- Commands with an unknown op or missing a field their op needs (first missing field named).
SELECT cmd_id, store_id, op, problem
FROM (
    SELECT DISTINCT
        cmd_id, store_id, op,
        CASE
            WHEN op NOT IN ('issue', 'revoke', 'redeem', 'sign_out', 'purge') THEN 'unknown_op'
            WHEN op = 'issue' AND code_id IS NULL THEN 'missing_code_id'
            WHEN op = 'issue' AND code IS NULL THEN 'missing_code'
            WHEN op = 'issue' AND expires_at IS NULL THEN 'missing_expires_at'
            WHEN op = 'revoke' AND code_id IS NULL THEN 'missing_code_id'
            WHEN op = 'redeem' AND code IS NULL THEN 'missing_code'
            WHEN op = 'redeem' AND device_id IS NULL THEN 'missing_device_id'
            WHEN op = 'sign_out' AND device_id IS NULL THEN 'missing_device_id'
        END AS problem
    FROM access_log
)
WHERE problem IS NOT NULL
