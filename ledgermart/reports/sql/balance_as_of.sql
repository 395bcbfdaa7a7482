-- Every account's balance on four dates, as known now and as known then.
WITH wanted AS (
    SELECT account_id, unnest(['2022-12-31', '2023-12-31', '2024-02-29', '2024-06-14']::DATE[]) AS as_of_date
    FROM bank_account
)
SELECT w.account_id, as_of_date, count(l.account_id) AS row_count, sum(amount)::DECIMAL(28,2) AS balance,
    (sum(amount) FILTER (posted_at::DATE <= as_of_date))::DECIMAL(28,2) AS known_balance
FROM wanted w LEFT JOIN bank_ledger l ON l.account_id = w.account_id AND l.transaction_date <= w.as_of_date
GROUP BY w.account_id, as_of_date
