-- Flows per currency, with every posting counted once on each calendar level.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
), levelled AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level
    FROM postings WHERE year(transaction_date) BETWEEN 2000 AND 2029
)
SELECT currency_id, period_level,
    coalesce(date_trunc(nullif(period_level, 'all'), transaction_date)::DATE, DATE '2000-01-01') AS period_start,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (amount > 0) AS inflow_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    count(*) FILTER (amount < 0) AS outflow_count,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount,
    count(*) FILTER (amount < 0 AND channel = 'ATM') AS atm_outflow_count,
    coalesce(sum(amount) FILTER (amount < 0 AND channel = 'ATM'), 0)::DECIMAL(28,2) AS atm_outflow_amount
FROM levelled JOIN bank_account USING (account_id)
GROUP BY currency_id, period_level, period_start
