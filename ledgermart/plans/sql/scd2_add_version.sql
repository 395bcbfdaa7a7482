-- The loadable accounts whose limit differs from that of their highest stored key.
WITH newest AS (
    SELECT * FROM stored_dim_account QUALIFY account_key = max(account_key) OVER (PARTITION BY account_id)
)
SELECT s.account_id, s.account_number, s.allowed_overdraft
FROM bank_account s JOIN newest n ON n.account_id = s.account_id
WHERE (length(s.account_number) > 20) IS NOT TRUE AND n.allowed_overdraft IS DISTINCT FROM s.allowed_overdraft
