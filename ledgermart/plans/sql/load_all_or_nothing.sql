-- The verdict on each extract, and the latest accepted one at that point.
WITH per_account AS (
    SELECT extract_date, count(*) AS copies, count(*) FILTER (length(account_number) > 20) AS too_long
    FROM bank_account_extract GROUP BY extract_date, account_id
), offers AS (
    SELECT extract_date, sum(copies)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_ids,
        sum(too_long)::BIGINT AS long_numbers, repeated_ids + long_numbers = 0 AS accepted
    FROM per_account GROUP BY extract_date
)
SELECT o.*, held.extract_date AS table_date, coalesce(held.row_count, 0) AS table_rows
FROM offers o ASOF LEFT JOIN (FROM offers WHERE accepted) held ON o.extract_date >= held.extract_date
