-- Each currency's opening balance, flows and closing balance per active month. Unknown accounts stand apart.
WITH months AS (
    SELECT account_id IN (SELECT account_id FROM bank_account) AS is_known_account,
        currency_id, last_day(transaction_date) AS date_key, count(DISTINCT account_id) AS account_count,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount,
        sum(amount) AS net
    FROM bank_ledger LEFT JOIN bank_account USING (account_id)
    GROUP BY ALL
), opened AS (
    SELECT *, (
        SELECT coalesce(sum(net), 0) FROM months earlier
        WHERE earlier.currency_id IS NOT DISTINCT FROM m.currency_id AND earlier.date_key < m.date_key
            AND earlier.is_known_account = m.is_known_account
    )::DECIMAL(28,2) AS opening_balance
    FROM months m
)
SELECT is_known_account, currency_id, date_key, account_count, opening_balance, inflow_amount, outflow_amount,
    (opening_balance + inflow_amount + outflow_amount)::DECIMAL(28,2) AS closing_balance
FROM opened
WHERE year(date_key) BETWEEN 2000 AND 2029
