-- The cube over region, gender and active flag, taken directly on the postings.
SELECT currency_id, grouping(region, gender, is_active)::INT AS rolled_up, region, gender, is_active,
    count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount
FROM bank_ledger
JOIN bank_account USING (account_id)
JOIN bank_customer USING (customer_id)
JOIN bank_city USING (city_id)
WHERE year(transaction_date) BETWEEN 2000 AND 2029
GROUP BY currency_id, CUBE (region, gender, is_active)
