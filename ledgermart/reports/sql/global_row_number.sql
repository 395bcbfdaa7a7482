-- The ledger numbered in business order.
SELECT row_number() OVER (
    ORDER BY transaction_date, posted_at, account_id,
        amount NULLS FIRST, employee_id NULLS FIRST, location_id NULLS FIRST
) AS row_no, *
FROM bank_ledger
