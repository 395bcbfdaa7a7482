-- Balance statistics from an explicit list of every day of every active month.
WITH closings AS (
    SELECT DISTINCT account_id, transaction_date,
        sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date) AS closing
    FROM bank_ledger
), months AS (
    SELECT DISTINCT account_id, last_day(transaction_date) AS date_key
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
), days AS (
    SELECT *, date_key - unnest(range(day(date_key)))::INT AS calendar_day FROM months
), daily AS (
    SELECT d.account_id, date_key, coalesce(closing, 0)::DECIMAL(28,2) AS balance
    FROM days d ASOF LEFT JOIN closings c ON d.account_id = c.account_id AND calendar_day >= transaction_date
)
SELECT account_id, date_key, sum(balance)::DECIMAL(28,2) AS balance_days,
    sum(balance)::DOUBLE / count(*) AS average_balance,
    min(balance) AS lowest_balance, max(balance) AS highest_balance,
    (count(*) FILTER (balance < 0))::INT AS negative_days
FROM daily GROUP BY account_id, date_key
