-- One report over the daily fact, as it stands after the first run and after the recurring load.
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
),
accounts AS (
    SELECT o.account_id, o.currency_id, manager_id, region, number_fits, s.account_number AS source_number,
        stored.account_key IS NOT NULL AS is_stored, stored.account_number AS stored_number,
        number_fits AND stored.allowed_overdraft IS DISTINCT FROM s.allowed_overdraft AS gets_version
    FROM owned_accounts o
    JOIN bank_customer USING (customer_id) JOIN bank_city USING (city_id)
    JOIN bank_account s ON s.account_id = o.account_id
    LEFT JOIN (
        FROM stored_dim_account QUALIFY account_key = max(account_key) OVER (PARTITION BY account_id)
    ) stored ON stored.account_id = o.account_id
    WHERE manager_id IN (FROM employees) AND (is_stored OR number_fits)
), postings AS (
    SELECT *, is_stored AND posted_at < TIMESTAMP '2024-06-14 12:00:00' AS in_first_run
    FROM bank_ledger JOIN accounts USING (account_id)
    LEFT JOIN bank_location USING (location_id) LEFT JOIN bank_location_type USING (location_type_id)
    WHERE year(transaction_date) BETWEEN 2000 AND 2029
    QUALIFY in_first_run = bool_or(in_first_run) OVER (PARTITION BY account_id, transaction_date)
)
SELECT reading_no, year(transaction_date)::INT AS year, currency_id, region,
    count(DISTINCT (account_id, transaction_date)) AS row_count, count(DISTINCT account_id) AS account_count,
    count(DISTINCT (account_id, gets_version AND NOT in_first_run)) AS version_count,
    count(DISTINCT if(reading_no = 2 AND number_fits, source_number, stored_number)) AS number_count,
    count(DISTINCT manager_id) AS employee_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount,
    coalesce(sum(amount) FILTER (amount < 0 AND location_type_name = 'ATM'), 0)::DECIMAL(28,2) AS atm_outflow_amount
FROM postings, (VALUES (1), (2)) readings (reading_no)
WHERE in_first_run OR reading_no = 2
GROUP BY ALL
