-- Flows by how often a monthly load and one legacy run into the same table count them.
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
    SELECT transaction_date, last_day(transaction_date) AS date_key, a.currency_id, amount,
        EXISTS (FROM employees e WHERE e.employee_id = manager_id) AS in_month,
        EXISTS (FROM employees e WHERE e.employee_id = l.employee_id) AND t.location_type_id IS NOT NULL
            AND o.account_id IS NOT NULL AS usable
    FROM bank_ledger l
    LEFT JOIN bank_account a ON a.account_id = l.account_id
    LEFT JOIN owned_accounts o ON o.account_id = l.account_id AND number_fits
    LEFT JOIN bank_location p USING (location_id)
    LEFT JOIN bank_location_type t ON t.location_type_id = p.location_type_id
    WHERE year(transaction_date) BETWEEN 2000 AND 2029
)
SELECT date_key, currency_id,
    CASE WHEN in_month AND usable AND transaction_date < date_key THEN 2
        WHEN in_month OR usable THEN 1 ELSE 0 END AS times_counted,
    count(*) AS row_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount
FROM postings
GROUP BY ALL
