-- Account-months where the days of an append-only snapshot do not add up to the ledger.
WITH days AS (
    SELECT run_no, account_id, transaction_date, count(*) AS postings, coalesce(sum(amount), 0) AS net,
        sum(coalesce(sum(amount), 0)) OVER (PARTITION BY run_no, account_id ORDER BY transaction_date) AS balance,
        run_no = min(run_no) OVER (PARTITION BY account_id, transaction_date) AS stored
    FROM (
        SELECT 1 AS run_no, * FROM bank_ledger WHERE posted_at < TIMESTAMP '2024-06-14 12:00:00'
        UNION ALL SELECT 2, * FROM bank_ledger
    )
    GROUP BY run_no, account_id, transaction_date
)
SELECT account_id, last_day(transaction_date) AS date_key,
    (sum(postings) FILTER (stored))::BIGINT AS daily_rows,
    (sum(postings) FILTER (run_no = 2))::BIGINT AS true_rows,
    (sum(net) FILTER (stored))::DECIMAL(28,2) AS daily_net,
    (sum(net) FILTER (run_no = 2))::DECIMAL(28,2) AS true_net,
    (arg_max(balance, transaction_date) FILTER (stored))::DECIMAL(28,2) AS daily_balance,
    (arg_max(balance, transaction_date) FILTER (run_no = 2))::DECIMAL(28,2) AS true_balance
FROM days
WHERE year(transaction_date) BETWEEN 2000 AND 2029
GROUP BY account_id, date_key
HAVING daily_rows <> true_rows OR daily_net <> true_net OR daily_balance <> true_balance
