-- Boundaries crossed between an account's active days, and follow-up dates.
WITH days AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS previous_date
    FROM (SELECT DISTINCT account_id, transaction_date FROM bank_ledger)
)
SELECT *,
    date_diff('day', previous_date, transaction_date)::INT AS days_apart,
    date_diff('month', previous_date, transaction_date)::INT AS months_apart,
    date_diff('year', previous_date, transaction_date)::INT AS years_apart,
    transaction_date + 30 AS plus_30_days,
    (transaction_date + INTERVAL 1 MONTH)::DATE AS plus_month,
    (transaction_date + INTERVAL 1 YEAR)::DATE AS plus_year
FROM days
