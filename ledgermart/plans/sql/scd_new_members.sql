-- The loadable accounts that the stored dimension lacks.
SELECT s.account_id, s.account_number, s.allowed_overdraft
FROM bank_account s
WHERE (length(s.account_number) > 20) IS NOT TRUE AND s.account_id NOT IN (SELECT account_id FROM stored_dim_account)
