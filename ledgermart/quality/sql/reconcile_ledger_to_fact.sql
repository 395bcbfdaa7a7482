-- Every ledger row under the first outcome that applies to it.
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
)
SELECT
    CASE WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN NOT year(transaction_date) BETWEEN 2000 AND 2029 THEN 'outside_calendar'
        WHEN length(a.account_number) > 20 THEN 'no_account'
        WHEN (a.customer_id IN (FROM customers)) IS NOT TRUE THEN 'no_customer'
        WHEN (a.currency_id IN (FROM currencies)) IS NOT TRUE THEN 'no_currency'
        WHEN (a.employee_id IN (FROM employees)) IS NOT TRUE THEN 'no_employee'
        WHEN coalesce(amount, 0) = 0 THEN 'no_flow'
        ELSE 'loaded' END AS outcome,
    a.currency_id, count(*) AS row_count, count(DISTINCT l.account_id) AS account_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount
FROM bank_ledger l LEFT JOIN bank_account a ON a.account_id = l.account_id
GROUP BY 1, 2
