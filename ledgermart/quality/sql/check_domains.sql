-- The largest size and the number of violations for every length and precision rule.
WITH rules (table_name, column_name, allowed_size, sizes) AS (
    SELECT 'bank_ledger', 'amount', 16, list(length(floor(turnover)::VARCHAR))
    FROM (SELECT sum(abs(amount)) AS turnover FROM bank_ledger GROUP BY account_id)
    UNION ALL SELECT 'bank_customer', 'first_name', 100, list(length(first_name)) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'last_name', 100, list(length(last_name)) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'gender', 1, list(length(gender)) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'national_id_number', 15, list(length(national_id_number)) FROM bank_customer
    UNION ALL SELECT 'bank_customer', 'phone_number', 20, list(length(phone_number)) FROM bank_customer
    UNION ALL SELECT 'bank_employee', 'first_name', 100, list(length(first_name)) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'last_name', 100, list(length(last_name)) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'national_id_number', 15, list(length(national_id_number)) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'job_title', 50, list(length(job_title)) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'marital_status', 1, list(length(marital_status)) FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'gender', 1, list(length(gender)) FROM bank_employee
    UNION ALL SELECT 'bank_account', 'account_number', 20, list(length(account_number)) FROM bank_account
    UNION ALL SELECT 'bank_currency', 'code', 5, list(length(code)) FROM bank_currency
    UNION ALL SELECT 'bank_currency', 'name', 100, list(length(name)) FROM bank_currency
    UNION ALL SELECT 'bank_currency', 'short_name', 20, list(length(short_name)) FROM bank_currency
    UNION ALL SELECT 'bank_currency', 'country_name', 100, list(length(country_name)) FROM bank_currency
    UNION ALL SELECT 'bank_city', 'city_name', 100, list(length(city_name)) FROM bank_city
    UNION ALL SELECT 'bank_city', 'region', 100, list(length(region)) FROM bank_city
    UNION ALL SELECT 'bank_city', 'east_west', 1, list(length(east_west)) FROM bank_city
)
SELECT table_name, column_name, allowed_size, list_max(sizes)::INT AS largest_size,
    coalesce(len([size FOR size IN sizes IF size > allowed_size]), 0) AS violation_count
FROM rules
