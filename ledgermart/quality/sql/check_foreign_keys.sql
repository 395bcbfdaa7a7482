-- Ids without a parent row, and transaction dates outside the calendar.
WITH offenders (table_name, column_name, missing_value) AS (
    SELECT 'bank_ledger', 'transaction_date', transaction_date::VARCHAR
    FROM bank_ledger WHERE NOT year(transaction_date) BETWEEN 2000 AND 2029
    UNION ALL SELECT 'bank_ledger', 'account_id', account_id::VARCHAR
    FROM bank_ledger ANTI JOIN bank_account USING (account_id)
    UNION ALL SELECT 'bank_ledger', 'employee_id', employee_id::VARCHAR
    FROM bank_ledger ANTI JOIN bank_employee USING (employee_id)
    UNION ALL SELECT 'bank_ledger', 'location_id', location_id::VARCHAR
    FROM bank_ledger ANTI JOIN bank_location USING (location_id)
    UNION ALL SELECT 'bank_account', 'customer_id', customer_id::VARCHAR
    FROM bank_account ANTI JOIN bank_customer USING (customer_id)
    UNION ALL SELECT 'bank_account', 'currency_id', currency_id::VARCHAR
    FROM bank_account ANTI JOIN bank_currency USING (currency_id)
    UNION ALL SELECT 'bank_account', 'employee_id', employee_id::VARCHAR
    FROM bank_account ANTI JOIN bank_employee USING (employee_id)
    UNION ALL SELECT 'bank_customer', 'city_id', city_id::VARCHAR
    FROM bank_customer ANTI JOIN bank_city USING (city_id)
    UNION ALL SELECT 'bank_employee', 'city_id', city_id::VARCHAR
    FROM bank_employee ANTI JOIN bank_city USING (city_id)
    UNION ALL SELECT 'bank_location', 'location_type_id', location_type_id::VARCHAR
    FROM bank_location ANTI JOIN bank_location_type USING (location_type_id)
)
SELECT *, count(*) AS row_count FROM offenders WHERE missing_value IS NOT NULL GROUP BY ALL
