-- Active account-months that closed beyond the limit in the latest extract.
WITH months AS (
    SELECT DISTINCT account_id, last_day(transaction_date) AS date_key,
        coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY date_key), 0)::DECIMAL(28,2) AS balance
    FROM bank_ledger
), limits AS (
    SELECT DISTINCT account_id, extract_date, coalesce(allowed_overdraft, 0)::DECIMAL(10,3) AS allowed_overdraft
    FROM bank_account_extract
)
SELECT m.*, extract_date, allowed_overdraft, (-(balance + allowed_overdraft))::DECIMAL(30,3) AS excess
FROM months m ASOF JOIN limits l ON m.account_id = l.account_id AND date_key >= extract_date
WHERE year(date_key) BETWEEN 2000 AND 2029 AND balance + allowed_overdraft < 0
