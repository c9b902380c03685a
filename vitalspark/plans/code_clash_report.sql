-- Code strings held by two or more codes of a clinic; lookups reach the highest seq.
SELECT
    store_id,
    code,
    count(*) AS holders,
    list(id ORDER BY seq DESC, id DESC)[1] AS visible_id,
    list(id ORDER BY seq DESC, id DESC)[2:] AS hidden_ids
FROM code_ledger
GROUP BY store_id, code
HAVING count(*) >= 2
