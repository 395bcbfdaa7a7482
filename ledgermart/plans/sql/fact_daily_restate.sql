-- The daily snapshot as first built before the restatement date, and from the whole ledger after it.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
),
days AS (
    SELECT run_no, account_id, transaction_date AS date_key,
        (sum(sum(amount)) OVER (PARTITION BY run_no, account_id ORDER BY date_key))::DECIMAL(18,2) AS balance,
        count(*) FILTER (amount > 0) AS inflow_count,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18,2) AS inflow_amount,
        count(*) FILTER (amount < 0) AS outflow_count,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18,2) AS outflow_amount,
        count(*) FILTER (amount < 0 AND channel = 'ATM') AS atm_outflow_count,
        coalesce(sum(amount) FILTER (amount < 0 AND channel = 'ATM'), 0)::DECIMAL(18,2) AS atm_outflow_amount
    FROM (
        SELECT 1 AS run_no, * FROM postings WHERE posted_at < TIMESTAMP '2024-06-14 12:00:00'
        UNION ALL SELECT 2, * FROM postings
    )
    GROUP BY run_no, account_id, date_key
    QUALIFY year(date_key) BETWEEN 2000 AND 2029
)
SELECT * EXCLUDE (run_no) FROM days WHERE run_no = if(date_key < DATE '2024-05-15', 1, 2)
