-- Regional totals from every account's balance at every quarter end.
WITH quarters AS (
    SELECT last_day(start) AS quarter_end
    FROM generate_series(DATE '2000-03-01', DATE '2029-12-01', INTERVAL 3 MONTH) AS starts (start)
), balances AS (
    SELECT account_id, quarter_end, coalesce(sum(amount), 0) AS balance
    FROM bank_ledger JOIN quarters ON transaction_date <= quarter_end
    GROUP BY account_id, quarter_end
)
SELECT quarter_end, region, currency_id, count(*) AS account_count, count(*) FILTER (balance < 0) AS overdrawn_count,
    coalesce(sum(balance) FILTER (balance > 0), 0)::DECIMAL(28,2) AS deposit_total,
    coalesce(sum(balance) FILTER (balance < 0), 0)::DECIMAL(28,2) AS overdrawn_total
FROM balances
JOIN bank_account USING (account_id)
LEFT JOIN bank_customer USING (customer_id)
LEFT JOIN bank_city USING (city_id)
GROUP BY quarter_end, region, currency_id
