-- Per account, whether its postings are keyed at once, after the retry, or not at all.
WITH totals AS (
    SELECT account_id, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
    FROM bank_ledger GROUP BY account_id
), stored AS (
    SELECT account_id, max(account_key) AS stored_key FROM stored_dim_account GROUP BY account_id
), loadable AS (
    SELECT account_id FROM bank_account WHERE (length(account_number) > 20) IS NOT TRUE
)
SELECT account_id,
    CASE WHEN stored_key IS NOT NULL THEN 'loaded'
        WHEN account_id IN (FROM loadable) THEN 'released' ELSE 'waiting' END AS outcome,
    stored_key, row_count, net_amount
FROM totals LEFT JOIN stored USING (account_id)
