-- Postings with their customer, currency, handling employee and channel.
WITH owners AS (
    SELECT account_id, customer_id, last_name AS customer_last_name, currency_id, code AS currency_code
    FROM bank_account JOIN bank_customer USING (customer_id) JOIN bank_currency USING (currency_id)
), channels AS (
    SELECT location_id, location_type_name AS transaction_type
    FROM bank_location JOIN bank_location_type USING (location_type_id)
)
SELECT account_id, transaction_date, amount, customer_id, customer_last_name, currency_id, currency_code,
    employee_id, job_title, transaction_type
FROM bank_ledger JOIN owners USING (account_id) JOIN channels USING (location_id) JOIN bank_employee USING (employee_id)
