-- Quarterly outflows per account and channel.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
)
SELECT account_id, (date_trunc('quarter', transaction_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end, channel,
    count(*) AS outflow_count, sum(amount)::DECIMAL(28,2) AS outflow_amount,
    sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY account_id, quarter_end))::DOUBLE AS outflow_share
FROM postings
WHERE amount < 0
GROUP BY account_id, quarter_end, channel
