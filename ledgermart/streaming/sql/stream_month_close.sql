-- Postings per account-month, split at the moment the month closes.
WITH marked AS (
    SELECT *, posted_at < date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS on_time
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
)
SELECT account_id, last_day(transaction_date) AS date_key,
    count(*) FILTER (on_time) AS on_time_count,
    coalesce(sum(amount) FILTER (on_time), 0)::DECIMAL(28,2) AS on_time_amount,
    count(*) FILTER (NOT on_time) AS adjustment_count,
    coalesce(sum(amount) FILTER (NOT on_time), 0)::DECIMAL(28,2) AS adjustment_amount
FROM marked GROUP BY account_id, date_key
