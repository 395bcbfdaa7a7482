-- Null counts of the twelve required source columns.
WITH counts (table_name, column_name, row_count, filled, first_id) AS (
    SELECT 'bank_customer', 'first_name', count(*), count(first_name),
        min(customer_id) FILTER (first_name IS NULL) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'last_name', count(*), count(last_name),
        min(customer_id) FILTER (last_name IS NULL) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'is_active', count(*), count(is_active),
        min(customer_id) FILTER (is_active IS NULL) FROM bank_customer
    UNION ALL SELECT 'bank_employee', 'first_name', count(*), count(first_name),
        min(employee_id) FILTER (first_name IS NULL) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'last_name', count(*), count(last_name),
        min(employee_id) FILTER (last_name IS NULL) FROM bank_employee
    UNION ALL SELECT 'bank_account', 'customer_id', count(*), count(customer_id),
        min(account_id) FILTER (customer_id IS NULL) FROM bank_account
    UNION ALL SELECT 'bank_account', 'currency_id', count(*), count(currency_id),
        min(account_id) FILTER (currency_id IS NULL) FROM bank_account
    UNION ALL SELECT 'bank_account', 'employee_id', count(*), count(employee_id),
        min(account_id) FILTER (employee_id IS NULL) FROM bank_account
    UNION ALL SELECT 'bank_ledger', 'account_id', count(*), count(account_id),
        min(account_id) FILTER (account_id IS NULL) FROM bank_ledger
    UNION ALL SELECT 'bank_ledger', 'transaction_date', count(*), count(transaction_date),
        min(account_id) FILTER (transaction_date IS NULL) FROM bank_ledger
    UNION ALL SELECT 'bank_ledger', 'employee_id', count(*), count(employee_id),
        min(account_id) FILTER (employee_id IS NULL) FROM bank_ledger
    UNION ALL SELECT 'bank_ledger', 'location_id', count(*), count(location_id),
        min(account_id) FILTER (location_id IS NULL) FROM bank_ledger
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, first_id, row_count = filled AS passed
FROM counts
