-- Ledger totals per posting month and validation outcome.
SELECT date_trunc('month', posted_at)::DATE AS posted_month,
    CASE WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN NOT year(transaction_date) BETWEEN 2000 AND 2029 THEN 'outside_calendar'
        ELSE 'accepted' END AS outcome,
    count(*) AS row_count, count(DISTINCT l.account_id) AS account_count,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM bank_ledger l LEFT JOIN bank_account a ON a.account_id = l.account_id
GROUP BY posted_month, outcome
