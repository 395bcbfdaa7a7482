-- The largest outflows, one for every thousand ledger rows or part of a thousand.
SELECT row_number() OVER (
    ORDER BY amount, transaction_date, posted_at, account_id, employee_id NULLS FIRST, location_id NULLS FIRST
) AS rank_no, *
FROM bank_ledger
WHERE amount < 0
QUALIFY rank_no <= (SELECT (count(*) + 999) // 1000 FROM bank_ledger)
