-- Postings credited to their handler and to their account's manager.
WITH postings AS (
    SELECT l.account_id, year(transaction_date)::INT AS year, l.employee_id AS handler_id, a.employee_id AS manager_id
    FROM bank_ledger l LEFT JOIN bank_account a ON a.account_id = l.account_id
    WHERE year(transaction_date) BETWEEN 2000 AND 2029
), credits AS (
    SELECT *, handler_id AS employee_id, true AS handled FROM postings
    UNION ALL SELECT *, manager_id, false FROM postings
)
SELECT employee_id, year, job_title,
    count(*) FILTER (handled) AS handled_count, count(*) FILTER (NOT handled) AS managed_count,
    count(*) FILTER (handled AND handler_id = manager_id) AS both_count, count(DISTINCT account_id) AS account_count
FROM credits JOIN bank_employee USING (employee_id)
GROUP BY employee_id, year, job_title
