-- Each customer's accounts, limits, balance and last activity per currency.
WITH activity AS (
    SELECT account_id, count(*) AS postings, sum(amount) AS net, max(transaction_date) AS latest
    FROM bank_ledger GROUP BY account_id
)
SELECT customer_id, currency_id, count(account_id) AS account_count,
    coalesce(sum(allowed_overdraft), 0)::DECIMAL(30,3) AS overdraft_total,
    coalesce(sum(postings), 0)::BIGINT AS row_count, coalesce(sum(net), 0)::DECIMAL(28,2) AS balance,
    max(latest) AS last_transaction_date
FROM bank_customer LEFT JOIN bank_account USING (customer_id) LEFT JOIN activity USING (account_id)
GROUP BY customer_id, currency_id
