-- Bursts of equal postings, cut wherever the gap exceeds ten minutes.
WITH gaps AS (
    SELECT *, posted_at > lag(posted_at) OVER twins + INTERVAL 10 MINUTE AS breaks
    FROM bank_ledger WHERE amount <> 0
    WINDOW twins AS (PARTITION BY account_id, transaction_date, amount, employee_id, location_id ORDER BY posted_at)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER twins AS burst
    FROM gaps
    WINDOW twins AS (PARTITION BY account_id, transaction_date, amount, employee_id, location_id ORDER BY posted_at)
)
SELECT account_id, transaction_date, amount, employee_id, location_id,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at, count(*) AS row_count
FROM numbered
GROUP BY account_id, transaction_date, amount, employee_id, location_id, burst
HAVING count(*) > 1
