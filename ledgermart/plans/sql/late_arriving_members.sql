-- Each account-day with the pass in which all its members were in their dimensions.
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
),
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
),
days AS (
    SELECT account_id, transaction_date AS date_key,
        (sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY date_key))::DECIMAL(18,2) AS balance,
        count(*) FILTER (amount > 0) AS inflow_count,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18,2) AS inflow_amount,
        count(*) FILTER (amount < 0) AS outflow_count,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18,2) AS outflow_amount,
        count(*) FILTER (amount < 0 AND channel = 'ATM') AS atm_outflow_count,
        coalesce(sum(amount) FILTER (amount < 0 AND channel = 'ATM'), 0)::DECIMAL(18,2) AS atm_outflow_amount
    FROM postings
    GROUP BY account_id, date_key
    QUALIFY year(date_key) BETWEEN 2000 AND 2029
), customer_keys AS (
    SELECT customer_id, max(customer_key) AS customer_key, 1 AS customer_pass FROM stored_dim_customer GROUP BY ALL
    UNION ALL
    SELECT customer_id,
        (SELECT coalesce(max(customer_key), 0) FROM stored_dim_customer) + row_number() OVER (ORDER BY customer_id), 2
    FROM customers ANTI JOIN stored_dim_customer USING (customer_id)
), currency_keys AS (
    SELECT currency_id, max(currency_key) AS currency_key, 1 AS currency_pass FROM stored_dim_currency GROUP BY ALL
    UNION ALL
    SELECT currency_id,
        (SELECT coalesce(max(currency_key), 0) FROM stored_dim_currency) + row_number() OVER (ORDER BY currency_id), 2
    FROM currencies ANTI JOIN stored_dim_currency USING (currency_id)
), employee_keys AS (
    SELECT employee_id, max(employee_key) AS employee_key, 1 AS employee_pass FROM stored_dim_employee GROUP BY ALL
    UNION ALL
    SELECT employee_id,
        (SELECT coalesce(max(employee_key), 0) FROM stored_dim_employee) + row_number() OVER (ORDER BY employee_id), 2
    FROM employees ANTI JOIN stored_dim_employee USING (employee_id)
), keyed AS (
    SELECT account_id, customer_key, currency_key, employee_key,
        if(greatest(customer_pass, currency_pass, employee_pass) = 1, 'loaded', 'released') AS outcome
    FROM bank_account
    JOIN customer_keys USING (customer_id) JOIN currency_keys USING (currency_id) JOIN employee_keys USING (employee_id)
)
SELECT account_id, date_key, coalesce(outcome, 'waiting') AS outcome, customer_id, currency_id, employee_id,
    customer_key, currency_key, employee_key, days.* EXCLUDE (account_id, date_key)
FROM days JOIN bank_account USING (account_id) LEFT JOIN keyed USING (account_id)
WHERE (length(account_number) > 20) IS NOT TRUE
