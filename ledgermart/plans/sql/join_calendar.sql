-- The calendar, with its positions and bounds taken by windows, and each day's activity.
WITH days AS (
    SELECT moment::DATE AS d, strftime(d, '%U')::INT AS sundays
    FROM generate_series(DATE '2000-01-01', DATE '2029-12-31', INTERVAL 1 DAY) AS moments (moment)
), activity AS (
    SELECT transaction_date AS d, count(*) AS postings, count(DISTINCT account_id) AS accounts
    FROM bank_ledger GROUP BY d
)
SELECT d AS date_key, day(d)::TINYINT AS day,
    if(day(d) BETWEEN 11 AND 13 OR day(d) % 10 NOT BETWEEN 1 AND 3, 'th', ['st', 'nd', 'rd'][day(d) % 10])
        AS day_suffix,
    (dayofweek(d) + 1)::TINYINT AS weekday, dayname(d) AS weekday_name, isodow(d) >= 6 AS is_weekend,
    false AS is_holiday, NULL::VARCHAR AS holiday_text,
    (count(*) OVER (PARTITION BY last_day(d), isodow(d) ORDER BY d))::TINYINT AS dow_in_month,
    dayofyear(d)::SMALLINT AS day_of_year,
    (sundays - min(sundays) OVER in_month + 1)::TINYINT AS week_of_month,
    (sundays - min(sundays) OVER in_year + 1)::TINYINT AS week_of_year,
    weekofyear(d)::TINYINT AS iso_week_of_year, month(d)::TINYINT AS month, monthname(d) AS month_name,
    quarter(d)::TINYINT AS quarter, ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
    year(d)::INT AS year, strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%b%Y') AS month_year,
    min(d) OVER in_month AS first_day_of_month, max(d) OVER in_month AS last_day_of_month,
    min(d) OVER in_quarter AS first_day_of_quarter, max(d) OVER in_quarter AS last_day_of_quarter,
    min(d) OVER in_year AS first_day_of_year, max(d) OVER in_year AS last_day_of_year,
    max(d) OVER in_month + 1 AS first_day_of_next_month, max(d) OVER in_year + 1 AS first_day_of_next_year,
    coalesce(postings, 0) AS row_count, coalesce(accounts, 0) AS account_count
FROM days LEFT JOIN activity USING (d)
WINDOW in_month AS (PARTITION BY last_day(d)),
    in_quarter AS (PARTITION BY date_trunc('quarter', d)),
    in_year AS (PARTITION BY year(d))
