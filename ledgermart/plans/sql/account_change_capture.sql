-- Each extract compared with its predecessor by a full outer join.
WITH extracts AS (
    SELECT DISTINCT * FROM bank_account_extract
), steps AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM extracts)
), older AS (
    SELECT * FROM extracts JOIN steps USING (extract_date) WHERE next_date IS NOT NULL
)
SELECT coalesce(n.account_id, o.account_id) AS account_id, coalesce(n.extract_date, o.next_date) AS extract_date,
    CASE WHEN o.account_id IS NULL THEN 'insert'
        WHEN n.account_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    o.account_number AS old_number, n.account_number AS new_number,
    o.allowed_overdraft AS old_overdraft, n.allowed_overdraft AS new_overdraft,
    change_kind = 'update'
        AND (old_number <> new_number OR old_overdraft <> new_overdraft) IS NOT TRUE AS null_change_only
FROM older o FULL JOIN extracts n ON n.account_id = o.account_id AND n.extract_date = o.next_date
WHERE change_kind <> 'update' OR old_number IS DISTINCT FROM new_number OR old_overdraft IS DISTINCT FROM new_overdraft
