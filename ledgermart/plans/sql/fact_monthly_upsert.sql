-- The monthly snapshot from the whole ledger, compared with the one from the rows posted early.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
), builds AS (
    SELECT build, account_id, last_day(transaction_date) AS date_key,
        (sum(sum(amount)) OVER (PARTITION BY build, account_id ORDER BY date_key))::DECIMAL(18,2) AS balance,
        count(*) FILTER (amount > 0) AS inflow_count,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18,2) AS inflow_amount,
        count(*) FILTER (amount < 0) AS outflow_count,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18,2) AS outflow_amount,
        count(*) FILTER (amount < 0 AND channel = 'ATM') AS atm_outflow_count,
        coalesce(sum(amount) FILTER (amount < 0 AND channel = 'ATM'), 0)::DECIMAL(18,2) AS atm_outflow_amount
    FROM (
        SELECT 1 AS build, * FROM postings WHERE posted_at < TIMESTAMP '2024-06-14 12:00:00'
        UNION ALL SELECT 2, * FROM postings
    )
    GROUP BY build, account_id, date_key
    QUALIFY year(date_key) BETWEEN 2000 AND 2029
), earlier AS (
    SELECT * EXCLUDE (build) FROM builds WHERE build = 1
), later AS (
    SELECT * EXCLUDE (build) FROM builds WHERE build = 2
)
SELECT *, 'inserted' AS row_status FROM later ANTI JOIN earlier USING (account_id, date_key)
UNION ALL
SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (account_id, date_key)
UNION ALL
SELECT *, 'kept' FROM (FROM later INTERSECT FROM earlier)
