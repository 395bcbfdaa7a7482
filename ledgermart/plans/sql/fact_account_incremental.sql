-- The daily snapshot as two runs see it, keeping each account-day from the first run that has it.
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
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
),
days AS (
    SELECT run_no, account_id, transaction_date AS date_key,
        (sum(sum(amount)) OVER (PARTITION BY run_no, account_id ORDER BY date_key))::DECIMAL(18,2) AS balance,
        count(*) FILTER (amount > 0) AS inflow_count,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18,2) AS inflow_amount,
        count(*) FILTER (amount < 0) AS outflow_count,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18,2) AS outflow_amount,
        count(*) FILTER (amount < 0 AND channel = 'ATM') AS atm_outflow_count,
        coalesce(sum(amount) FILTER (amount < 0 AND channel = 'ATM'), 0)::DECIMAL(18,2) AS atm_outflow_amount
    FROM (
        SELECT 1 AS run_no, * FROM postings WHERE posted_at < TIMESTAMP '2024-06-14 12:00:00'
        UNION ALL SELECT 2, * FROM postings
    )
    GROUP BY run_no, account_id, date_key
    QUALIFY year(date_key) BETWEEN 2000 AND 2029
), stored AS (
    SELECT * FROM days QUALIFY run_no = min(run_no) OVER (PARTITION BY account_id, date_key)
)
SELECT row_number() OVER (ORDER BY run_no, date_key, account_id) AS fact_key,
    account_id, date_key, customer_id, currency_id, employee_id,
    balance, inflow_count, inflow_amount, outflow_count, outflow_amount, atm_outflow_count, atm_outflow_amount,
    run_no
FROM stored JOIN owned_accounts USING (account_id) JOIN employees ON employee_id = manager_id
WHERE number_fits
