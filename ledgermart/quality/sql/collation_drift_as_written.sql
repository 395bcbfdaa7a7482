-- The accounts for which one legacy load differs between exact and loose text comparison.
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
modes (loose) AS (VALUES (false), (true)),
merged AS (
    SELECT loose, s.account_id,
        count(*) FILTER (fits AND if(loose, lower(rtrim(d.account_number, ' ')) <> lower(rtrim(s.account_number, ' ')),
            d.account_number <> s.account_number)) AS renumbered,
        count(account_key)
            + count(*) FILTER (fits AND (account_key IS NULL OR d.allowed_overdraft <> s.allowed_overdraft)) AS versions
    FROM modes, (SELECT *, (length(account_number) > 20) IS NOT TRUE AS fits FROM bank_account) s
    LEFT JOIN stored_dim_account d ON d.account_id = s.account_id
    GROUP BY loose, s.account_id
), fine AS (
    SELECT loose, account_id, transaction_date, employee_id, amount,
        if(loose, lower(rtrim(location_type_name, ' ')), location_type_name) AS channel, count(*) AS postings
    FROM modes, bank_ledger
    JOIN bank_location USING (location_id) JOIN bank_location_type USING (location_type_id)
    JOIN owned_accounts USING (account_id) JOIN employees USING (employee_id)
    WHERE year(transaction_date) BETWEEN 2000 AND 2029
    GROUP BY ALL
), outcomes AS (
    SELECT loose, account_id, renumbered, versions * count(postings) AS row_count,
        (versions * coalesce(sum(amount::DECIMAL(28,2) * postings::INT)
            FILTER (amount < 0 AND channel = if(loose, 'atm', 'ATM')), 0))::DECIMAL(28,2) AS atm_amount,
        (nullif(versions, 0) * sum(amount))::DECIMAL(18,2) AS balance
    FROM merged LEFT JOIN fine USING (loose, account_id)
    GROUP BY loose, account_id, renumbered, versions
)
SELECT account_id, e.renumbered AS exact_renumbered, l.renumbered AS loose_renumbered,
    e.row_count AS exact_rows, l.row_count AS loose_rows,
    e.atm_amount AS exact_atm_amount, l.atm_amount AS loose_atm_amount,
    e.balance AS exact_balance, l.balance AS loose_balance
FROM outcomes e JOIN outcomes l USING (account_id)
WHERE l.loose AND NOT e.loose AND (e.renumbered <> l.renumbered OR e.row_count <> l.row_count
    OR e.atm_amount <> l.atm_amount OR e.balance IS DISTINCT FROM l.balance)
