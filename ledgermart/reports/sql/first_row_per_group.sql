-- Each account's first posting of every month.
SELECT account_id, last_day(transaction_date) AS month_end,
    transaction_date, posted_at, amount, employee_id, location_id
FROM bank_ledger
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, month_end
    ORDER BY transaction_date, posted_at, amount NULLS FIRST, employee_id NULLS FIRST, location_id NULLS FIRST
)
