-- Each active account-day joined to the outflows of its trailing 30 days.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
)
SELECT d.account_id, d.transaction_date,
    count(amount) AS outflow_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS outflow_amount,
    count(amount) FILTER (channel = 'ATM') AS atm_outflow_count,
    coalesce(sum(amount) FILTER (channel = 'ATM'), 0)::DECIMAL(28,2) AS atm_outflow_amount,
    min(amount) AS largest_outflow
FROM (SELECT DISTINCT account_id, transaction_date FROM bank_ledger) d
LEFT JOIN (FROM postings WHERE amount < 0) p
    ON p.account_id = d.account_id AND p.transaction_date BETWEEN d.transaction_date - 29 AND d.transaction_date
GROUP BY d.account_id, d.transaction_date
