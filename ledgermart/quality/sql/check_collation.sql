-- Compared texts with several spellings that differ only in case or trailing spaces.
WITH texts (table_name, column_name, spelling) AS (
    SELECT 'bank_account', 'account_number', account_number FROM bank_account
    UNION ALL SELECT 'bank_customer', 'gender', gender FROM bank_customer
    UNION ALL SELECT 'bank_employee', 'job_title', job_title FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'marital_status', marital_status FROM bank_employee
    UNION ALL SELECT 'bank_employee', 'gender', gender FROM bank_employee
    UNION ALL SELECT 'bank_currency', 'short_name', short_name FROM bank_currency
    UNION ALL SELECT 'bank_city', 'city_name', city_name FROM bank_city
    UNION ALL SELECT 'bank_city', 'region', region FROM bank_city
    UNION ALL SELECT 'bank_location_type', 'location_type_name', location_type_name FROM bank_location_type
), spellings AS (
    SELECT *, count(*) AS uses FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
), numbers (table_name, account_id, spelling, seen) AS (
    SELECT 'stored_dim_account', account_id, account_number, DATE '-infinity' FROM stored_dim_account
    UNION ALL SELECT 'stored_dim_account', account_id, account_number, DATE 'infinity' FROM bank_account
    UNION ALL SELECT 'bank_account_extract', account_id, account_number, extract_date FROM bank_account_extract
), over_time AS (
    SELECT *, lower(rtrim(spelling, ' ')) AS folded,
        first(spelling) OVER (PARTITION BY table_name, account_id, folded ORDER BY seen DESC, spelling) AS newest
    FROM numbers
)
SELECT table_name, column_name, lower(rtrim(spelling, ' ')) AS folded_text,
    first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
    count(*) AS spelling_count, sum(uses)::BIGINT AS row_count, (sum(uses) - max(uses))::BIGINT AS unusual_rows,
    NULL::BIGINT AS account_id
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT table_name, 'account_number', folded, newest,
    count(DISTINCT spelling), count(*), count(*) FILTER (spelling <> newest), account_id
FROM over_time
GROUP BY ALL
HAVING count(DISTINCT spelling) > 1
