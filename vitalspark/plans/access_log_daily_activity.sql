-- Commands per logging clinic and UTC day by operation; repeated rows of a command count once.
WITH log AS (SELECT DISTINCT ON (cmd_id) * FROM access_log)
SELECT store_id,
       CAST(cmd_at AS DATE) AS day,
       count(*) FILTER (WHERE op = 'issue') AS issue,
       count(*) FILTER (WHERE op = 'revoke') AS revoke,
       count(*) FILTER (WHERE op = 'redeem') AS redeem,
       count(*) FILTER (WHERE op = 'sign_out') AS sign_out,
       count(*) FILTER (WHERE op = 'purge') AS purge,
       count(*) FILTER (WHERE op NOT IN ('issue', 'revoke', 'redeem', 'sign_out', 'purge')) AS other,
       count(DISTINCT device_id) AS devices
FROM log
GROUP BY store_id, CAST(cmd_at AS DATE)
