-- The rows that each table of a fresh warehouse holds, and how many of them the facts use.
WITH
cities AS (
    SELECT city_id FROM bank_city
    WHERE (length(city_name) > 100 OR length(region) > 100 OR length(east_west) > 1) IS NOT TRUE
), employees AS (
    SELECT employee_id FROM bank_employee JOIN cities USING (city_id)
    WHERE length(first_name) <= 100 AND length(last_name) <= 100
        AND (length(job_title) > 50 OR length(national_id_number) > 15
            OR length(marital_status) > 1 OR length(gender) > 1) IS NOT TRUE
), customers AS (
    SELECT customer_id FROM bank_customer JOIN cities USING (city_id)
    WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND is_active IS NOT NULL
        AND (length(phone_number) > 20 OR length(national_id_number) > 15 OR length(gender) > 1) IS NOT TRUE
), currencies AS (
    SELECT currency_id FROM bank_currency
    WHERE (length(code) > 5 OR length(name) > 100 OR length(short_name) > 20
        OR length(country_name) > 100) IS NOT TRUE
), owned_accounts AS (
    SELECT account_id, customer_id, currency_id, employee_id AS manager_id,
        (length(account_number) > 20) IS NOT TRUE AS number_fits
    FROM bank_account JOIN customers USING (customer_id) JOIN currencies USING (currency_id)
), facts AS (
    SELECT DISTINCT account_id, last_day(transaction_date) AS date_key, customer_id, currency_id, manager_id
    FROM bank_ledger JOIN owned_accounts USING (account_id)
    WHERE number_fits AND manager_id IN (FROM employees) AND year(transaction_date) BETWEEN 2000 AND 2029
), counts (table_name, row_count, used_count) AS (
    SELECT 'dim_date', DATE '2030-01-01' - DATE '2000-01-01', count(DISTINCT date_key) FROM facts
    UNION ALL SELECT 'dim_currency', (SELECT count(*) FROM currencies), count(DISTINCT currency_id) FROM facts
    UNION ALL SELECT 'dim_employee', (SELECT count(*) FROM employees), count(DISTINCT manager_id) FROM facts
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM customers), count(DISTINCT customer_id) FROM facts
    UNION ALL SELECT 'dim_account',
        (SELECT count(*) FROM bank_account WHERE (length(account_number) > 20) IS NOT TRUE),
        count(DISTINCT account_id) FROM facts
    UNION ALL SELECT 'fact_account_monthly', count(*), count(*) FROM facts
)
SELECT table_name, row_count, row_count AS key_count, used_count FROM counts
