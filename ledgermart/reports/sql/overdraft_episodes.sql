-- Days below zero, grouped by the next day that closes at zero or above.
WITH closings AS (
    SELECT DISTINCT account_id, transaction_date AS dated,
        coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date), 0)::DECIMAL(28,2) AS balance
    FROM bank_ledger
)
SELECT low.account_id, min(low.dated) AS start_date, high.dated AS recovered_on,
    (high.dated - min(low.dated))::INT AS days_overdrawn, min(low.balance) AS lowest_balance,
    first(low.dated ORDER BY low.balance, low.dated) AS lowest_date
FROM (FROM closings WHERE balance < 0) low
ASOF LEFT JOIN (FROM closings WHERE balance >= 0) high ON low.account_id = high.account_id AND low.dated < high.dated
GROUP BY low.account_id, high.dated
