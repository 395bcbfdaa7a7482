-- The members and account-months that an initial load sets aside, counted by reason.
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
), reasons (table_name, reason) AS (
    SELECT 'dim_currency', concat_ws('; ',
        if(length(code) > 5, 'code exceeds 5 characters', NULL),
        if(length(name) > 100, 'name exceeds 100 characters', NULL),
        if(length(short_name) > 20, 'short_name exceeds 20 characters', NULL),
        if(length(country_name) > 100, 'country_name exceeds 100 characters', NULL))
    FROM bank_currency
    UNION ALL
    SELECT 'dim_employee', concat_ws('; ',
        if(first_name IS NULL, 'first_name is missing', NULL),
        if(length(first_name) > 100, 'first_name exceeds 100 characters', NULL),
        if(last_name IS NULL, 'last_name is missing', NULL),
        if(length(last_name) > 100, 'last_name exceeds 100 characters', NULL),
        if(length(national_id_number) > 15, 'national_id_number exceeds 15 characters', NULL),
        if(length(job_title) > 50, 'job_title exceeds 50 characters', NULL),
        if(length(marital_status) > 1, 'marital_status exceeds 1 characters', NULL),
        if(length(gender) > 1, 'gender exceeds 1 characters', NULL),
        if(length(city_name) > 100, 'city_name exceeds 100 characters', NULL),
        if(length(region) > 100, 'region exceeds 100 characters', NULL),
        if(length(east_west) > 1, 'east_west exceeds 1 characters', NULL))
    FROM bank_employee JOIN bank_city USING (city_id)
    UNION ALL
    SELECT 'dim_customer', concat_ws('; ',
        if(first_name IS NULL, 'first_name is missing', NULL),
        if(length(first_name) > 100, 'first_name exceeds 100 characters', NULL),
        if(last_name IS NULL, 'last_name is missing', NULL),
        if(length(last_name) > 100, 'last_name exceeds 100 characters', NULL),
        if(length(gender) > 1, 'gender exceeds 1 characters', NULL),
        if(length(national_id_number) > 15, 'national_id_number exceeds 15 characters', NULL),
        if(length(phone_number) > 20, 'phone_number exceeds 20 characters', NULL),
        if(is_active IS NULL, 'is_active is missing', NULL),
        if(length(city_name) > 100, 'city_name exceeds 100 characters', NULL),
        if(length(region) > 100, 'region exceeds 100 characters', NULL),
        if(length(east_west) > 1, 'east_west exceeds 1 characters', NULL))
    FROM bank_customer JOIN bank_city USING (city_id)
    UNION ALL
    SELECT 'dim_account', 'account_number exceeds 20 characters' FROM bank_account WHERE length(account_number) > 20
    UNION ALL
    SELECT 'fact_account_monthly', concat_ws('; ',
        if(customer_id IN (FROM customers), NULL, 'customer_key is missing'),
        if(currency_id IN (FROM currencies), NULL, 'currency_key is missing'),
        if(employee_id IN (FROM employees), NULL, 'employee_key is missing'),
        if(a.account_id IS NULL OR length(account_number) > 20, 'account_key is missing', NULL))
    FROM (
        SELECT DISTINCT account_id, last_day(transaction_date)
        FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
    ) m LEFT JOIN bank_account a ON a.account_id = m.account_id
)
SELECT table_name, reason, count(*) AS row_count FROM reasons WHERE reason <> '' GROUP BY table_name, reason
