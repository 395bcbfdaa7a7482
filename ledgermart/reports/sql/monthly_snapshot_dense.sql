-- Every month of each account's active span, computed from all its postings up to that month.
WITH spans AS (
    SELECT account_id,
        generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH) AS starts
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029 GROUP BY account_id
), months AS (
    SELECT account_id, last_day(unnest(starts)) AS date_key FROM spans
), active AS (
    SELECT account_id, last_day(transaction_date) AS month_end, count(*) AS postings, sum(amount) AS net
    FROM bank_ledger GROUP BY ALL
)
SELECT m.account_id, date_key,
    coalesce(sum(postings) FILTER (month_end = date_key), 0)::BIGINT AS row_count,
    coalesce(sum(net) FILTER (month_end = date_key), 0)::DECIMAL(28,2) AS net_amount,
    sum(net)::DECIMAL(28,2) AS balance, date_diff('month', max(month_end), date_key)::INT AS idle_months
FROM months m JOIN active a ON a.account_id = m.account_id AND month_end <= date_key
GROUP BY m.account_id, date_key
