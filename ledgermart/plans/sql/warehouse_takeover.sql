-- What becomes of each stored row when the warehouse is taken over.
WITH members (table_name, key, outcome) AS (
    SELECT 'stored_dim_account', account_key, if(length(account_number) > 20, 'too_long', 'loaded')
    FROM stored_dim_account
    UNION ALL
    SELECT 'stored_dim_currency', currency_key,
        if(length(code) > 5 OR length(short_name) > 20 OR greatest(length(name), length(country_name)) > 100,
            'too_long', 'loaded')
    FROM stored_dim_currency
    UNION ALL
    SELECT 'stored_dim_employee', employee_key,
        CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'null_value'
            WHEN greatest(length(first_name), length(last_name), length(city_name), length(region)) > 100
                OR length(job_title) > 50 OR length(national_id_number) > 15
                OR greatest(length(marital_status), length(gender), length(east_west)) > 1 THEN 'too_long'
            ELSE 'loaded' END
    FROM stored_dim_employee
    UNION ALL
    SELECT 'stored_dim_customer', customer_key,
        CASE WHEN first_name IS NULL OR last_name IS NULL OR is_active IS NULL THEN 'null_value'
            WHEN greatest(length(first_name), length(last_name), length(city_name), length(region)) > 100
                OR length(region_name) > 100 OR length(phone_number) > 20 OR length(national_id_number) > 15
                OR greatest(length(gender), length(east_west)) > 1 THEN 'too_long'
            ELSE 'loaded' END
    FROM stored_dim_customer
), loaded AS (
    SELECT table_name, key FROM members WHERE outcome = 'loaded'
), facts AS (
    SELECT 'stored_fact_account', fact_key,
        CASE WHEN list_count([customer_key, currency_key, employee_key, inflow_count, outflow_count, atm_outflow_count])
                + list_count([inflow_amount, outflow_amount, atm_outflow_amount]) < 9 THEN 'null_value'
            WHEN account_key NOT IN (SELECT key FROM loaded WHERE table_name = 'stored_dim_account') THEN 'no_account'
            WHEN customer_key NOT IN (SELECT key FROM loaded WHERE table_name LIKE '%customer') THEN 'no_customer'
            WHEN currency_key NOT IN (SELECT key FROM loaded WHERE table_name LIKE '%currency') THEN 'no_currency'
            WHEN employee_key NOT IN (SELECT key FROM loaded WHERE table_name LIKE '%employee') THEN 'no_employee'
            WHEN year(date_key) NOT BETWEEN 2000 AND 2029 THEN 'no_date'
            ELSE 'loaded' END
    FROM stored_fact_account
)
SELECT table_name, outcome, count(*) AS row_count, min(key) AS lowest_key, max(key) AS highest_key
FROM (FROM members UNION ALL FROM facts)
GROUP BY ALL
