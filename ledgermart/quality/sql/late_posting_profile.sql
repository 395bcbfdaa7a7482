-- Posting lags per month, with percentiles read off the sorted rows.
WITH lags AS (
    SELECT date_trunc('month', posted_at)::DATE AS posted_month, transaction_date,
        (posted_at::DATE - transaction_date)::INT AS days
    FROM bank_ledger
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY posted_month ORDER BY days) AS place,
        count(*) OVER (PARTITION BY posted_month) AS places
    FROM lags
)
SELECT posted_month, count(*) AS row_count,
    count(*) FILTER (days < 0) AS early_count, count(*) FILTER (days > 0) AS late_count,
    count(*) FILTER (transaction_date < posted_month) AS prior_month_count,
    min(days) FILTER (place * 100 >= places * 95) AS lag_p95,
    min(days) FILTER (place * 100 >= places * 99) AS lag_p99,
    max(days) AS max_lag
FROM placed GROUP BY posted_month
