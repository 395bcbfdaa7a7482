-- Sizes booked in both directions on one account-day; the nth inflow pairs with the nth outflow.
WITH numbered AS (
    SELECT *, abs(amount) AS size, row_number() OVER (PARTITION BY account_id, transaction_date, amount) AS turn
    FROM bank_ledger WHERE amount <> 0
)
SELECT account_id, transaction_date, size, count(*) - count(DISTINCT turn) AS pair_count, count(*) AS row_count,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
    (size::DECIMAL(28,2) * pair_count)::DECIMAL(28,2) AS inflated_amount
FROM numbered
GROUP BY account_id, transaction_date, size
HAVING pair_count > 0
