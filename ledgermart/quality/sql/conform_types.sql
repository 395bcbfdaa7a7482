-- The ledger in narrower types, with explicit range tests.
WITH converted AS (
    SELECT *,
        if(account_id BETWEEN -2147483648 AND 2147483647, account_id, NULL)::INT AS account_int,
        if(location_id BETWEEN -32768 AND 32767, location_id, NULL)::SMALLINT AS location_small,
        if(abs(amount) < 10000000, amount, NULL)::DECIMAL(10,3) AS amount_narrow,
        posted_at::DATE AS posted_date,
        if(posted_date - transaction_date BETWEEN 0 AND 255, posted_date - transaction_date, NULL)::SMALLINT AS lag_tiny
    FROM bank_ledger
)
SELECT account_id, transaction_date, account_int, location_small, amount_narrow, posted_date, lag_tiny,
    amount <> 0 AS amount_bit,
    (account_int IS NULL)::INT + (location_id IS NOT NULL AND location_small IS NULL)::INT
        + (amount IS NOT NULL AND amount_narrow IS NULL)::INT + (lag_tiny IS NULL)::INT AS failed_count
FROM converted
