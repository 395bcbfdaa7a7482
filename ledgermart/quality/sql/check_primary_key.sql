-- Repeated and null values of five keys.
WITH key_values (check_name, key_value) AS (
    SELECT 'dimension_key', account_key::VARCHAR FROM stored_dim_account
    UNION ALL SELECT 'dimension_account', account_id::VARCHAR FROM stored_dim_account
    UNION ALL SELECT 'extract_account', account_id || '|' || extract_date FROM bank_account_extract
    UNION ALL SELECT 'account_number', account_number FROM bank_account
    UNION ALL SELECT 'national_id', national_id_number FROM bank_customer
)
SELECT check_name, key_value, count(*) AS row_count
FROM key_values
GROUP BY check_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
