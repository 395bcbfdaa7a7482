-- Monthly outflows joined to the month and the year before.
WITH months AS (
    SELECT account_id, date_trunc('month', transaction_date) AS start,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow
    FROM bank_ledger GROUP BY ALL
)
SELECT m.account_id, last_day(m.start) AS date_key, m.outflow AS outflow_amount,
    coalesce(p.outflow, 0) AS previous_month_amount, coalesce(y.outflow, 0) AS previous_year_amount,
    (sum(m.outflow) OVER (PARTITION BY m.account_id, year(m.start) ORDER BY m.start))::DECIMAL(28,2)
        AS year_to_date_amount,
    abs(m.outflow::DOUBLE / nullif(y.outflow, 0)::DOUBLE) AS year_ratio
FROM months m
LEFT JOIN months p ON p.account_id = m.account_id AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.account_id = m.account_id AND y.start = m.start - INTERVAL 1 YEAR
