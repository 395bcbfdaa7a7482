-- Accounts by the month of their first stored day that a newer movement makes stale.
WITH stored AS (
    SELECT DISTINCT account_id, transaction_date FROM bank_ledger
    WHERE posted_at < TIMESTAMP '2024-06-14 12:00:00' AND year(transaction_date) BETWEEN 2000 AND 2029
), reach AS (
    SELECT account_id, min(transaction_date) AS since FROM bank_ledger
    WHERE posted_at >= TIMESTAMP '2024-06-14 12:00:00' AND amount <> 0
    GROUP BY account_id
), accounts AS (
    SELECT date_trunc('month', min(transaction_date))::DATE AS restate_from, count(*) AS stale_days
    FROM stored JOIN reach USING (account_id)
    WHERE transaction_date >= since
    GROUP BY account_id
)
SELECT restate_from, count(*) AS account_count, sum(stale_days)::BIGINT AS stale_day_count,
    (SELECT count(*) FROM accounts earlier WHERE earlier.restate_from < a.restate_from) AS accounts_left_stale
FROM accounts a
GROUP BY restate_from
