-- Every stored version, with the source's account number if the source has a loadable one.
SELECT d.* REPLACE (if(s.account_id IS NULL, d.account_number, s.account_number) AS account_number)
FROM stored_dim_account d
LEFT JOIN bank_account s ON s.account_id = d.account_id AND (length(s.account_number) > 20) IS NOT TRUE
