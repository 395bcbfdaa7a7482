-- Every posting with its account's latest extract row at its date.
SELECT l.account_id, l.transaction_date, l.amount, e.extract_date, e.account_number, e.allowed_overdraft
FROM bank_ledger l
ASOF LEFT JOIN (SELECT DISTINCT * FROM bank_account_extract) e
    ON l.account_id = e.account_id AND l.transaction_date >= e.extract_date
