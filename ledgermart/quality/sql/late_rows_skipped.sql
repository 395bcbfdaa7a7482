-- Account-days with rows posted after the day on which their first row was.
WITH marked AS (
    SELECT *, posted_at::DATE AS posted_on,
        min(posted_at::DATE) OVER (PARTITION BY account_id, transaction_date) AS loaded_on
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
)
SELECT account_id, transaction_date, loaded_on,
    count(*) FILTER (posted_on = loaded_on) AS loaded_count,
    count(*) FILTER (posted_on > loaded_on) AS skipped_count,
    coalesce(sum(amount) FILTER (posted_on > loaded_on), 0)::DECIMAL(28,2) AS skipped_amount,
    max(posted_on) AS last_posted_on
FROM marked
GROUP BY account_id, transaction_date, loaded_on
HAVING skipped_count > 0
