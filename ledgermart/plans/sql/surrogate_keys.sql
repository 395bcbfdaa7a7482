-- Account-days numbered by load, date and account.
WITH pairs AS (
    SELECT account_id, transaction_date, if(min(posted_at) < TIMESTAMP '2024-06-14 12:00:00', 1, 2) AS load_no
    FROM bank_ledger GROUP BY account_id, transaction_date
)
SELECT *, row_number() OVER (ORDER BY load_no, transaction_date, account_id) AS surrogate_key FROM pairs
