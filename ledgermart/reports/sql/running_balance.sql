-- The end-of-day balance on every posting, by a window over the raw rows.
SELECT account_id, transaction_date, posted_at, amount,
    (sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date))::DECIMAL(28,2) AS balance
FROM bank_ledger
