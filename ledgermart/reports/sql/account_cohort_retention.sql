-- Active accounts per first-month cohort and months since.
WITH active AS (
    SELECT account_id, date_trunc('month', transaction_date)::DATE AS start
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
), cohorts AS (
    SELECT account_id, min(start) AS cohort_month, count(*) OVER (PARTITION BY min(start)) AS cohort_size
    FROM active GROUP BY account_id
)
SELECT cohort_month, date_diff('month', cohort_month, start)::INT AS months_since, cohort_size,
    count(DISTINCT account_id) AS active_count, count(DISTINCT account_id) / cohort_size AS active_share
FROM active JOIN cohorts USING (account_id)
GROUP BY cohort_month, months_since, cohort_size
