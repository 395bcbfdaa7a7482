-- Control totals of the eight operational tables.
WITH totals (table_name, row_count, id_count, money_total, null_count) AS (
    SELECT 'bank_ledger', count(*), count(DISTINCT account_id), coalesce(sum(amount), 0)::DECIMAL(30,3),
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_ledger))
    FROM bank_ledger
    UNION ALL
    SELECT 'bank_account', count(*), count(DISTINCT account_id), coalesce(sum(allowed_overdraft), 0)::DECIMAL(30,3),
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_account))
    FROM bank_account
    UNION ALL
    SELECT 'bank_customer', count(*), count(DISTINCT customer_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_customer))
    FROM bank_customer
    UNION ALL
    SELECT 'bank_employee', count(*), count(DISTINCT employee_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_employee))
    FROM bank_employee
    UNION ALL
    SELECT 'bank_currency', count(*), count(DISTINCT currency_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_currency))
    FROM bank_currency
    UNION ALL
    SELECT 'bank_city', count(*), count(DISTINCT city_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_city))
    FROM bank_city
    UNION ALL
    SELECT 'bank_location', count(*), count(DISTINCT location_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_location))
    FROM bank_location
    UNION ALL
    SELECT 'bank_location_type', count(*), count(DISTINCT location_type_id), NULL,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bank_location_type))
    FROM bank_location_type
)
SELECT table_name, row_count, id_count, null_count::BIGINT AS null_count, money_total FROM totals
