-- Stored accounts that the source no longer has, with their ledger totals.
WITH purged AS (
    SELECT account_id, max(account_key) AS account_key, count(*) AS version_count
    FROM stored_dim_account
    WHERE account_id NOT IN (SELECT account_id FROM bank_account)
    GROUP BY account_id
)
SELECT account_id, account_key, version_count, count(transaction_date) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS balance, max(transaction_date) AS last_transaction_date
FROM purged LEFT JOIN bank_ledger USING (account_id)
GROUP BY ALL
