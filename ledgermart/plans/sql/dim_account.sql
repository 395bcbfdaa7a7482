-- The accounts whose number fits the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY account_id) AS account_key, account_id, account_number, allowed_overdraft
FROM bank_account
WHERE (length(account_number) > 20) IS NOT TRUE
