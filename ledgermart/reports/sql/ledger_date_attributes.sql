-- Calendar attributes of every posting. Week numbers count the Sundays since the period began.
WITH dated AS (
    SELECT account_id, transaction_date AS d,
        strftime(d, '%U')::INT AS sundays, date_trunc('month', d) AS month_start, date_trunc('year', d) AS year_start
    FROM bank_ledger
)
SELECT account_id, d AS transaction_date, quarter(d)::TINYINT AS quarter, dayofyear(d)::SMALLINT AS day_of_year,
    (dayofweek(d) + 1)::TINYINT AS weekday, isodow(d) >= 6 AS is_weekend,
    ((day(d) + 6) // 7)::TINYINT AS dow_in_month,
    (sundays - strftime(month_start, '%U')::INT + 1)::TINYINT AS week_of_month,
    (sundays - strftime(year_start, '%U')::INT + 1)::TINYINT AS week_of_year,
    weekofyear(d)::TINYINT AS iso_week_of_year,
    date_trunc('quarter', d)::DATE AS quarter_start, last_day(d) AS month_end,
    dayname(d) || ' ' || day(d)
        || if(day(d) BETWEEN 11 AND 13 OR day(d) % 10 NOT BETWEEN 1 AND 3, 'th', ['st', 'nd', 'rd'][day(d) % 10])
        || ' ' || monthname(d) AS day_label,
    strftime(d, '%Y%m%d') AS compact_date, strftime(d, '%m/%d/%Y') AS us_date, strftime(d, '%b%Y') AS month_year
FROM dated
