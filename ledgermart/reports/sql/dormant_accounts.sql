-- The accounts without a movement in 2024.
WITH activity AS (
    SELECT account_id, max(transaction_date) FILTER (amount <> 0) AS last_movement_date, sum(amount) AS net
    FROM bank_ledger WHERE transaction_date <= DATE '2024-12-31' GROUP BY account_id
)
SELECT account_id, customer_id, is_active AS customer_is_active, last_movement_date,
    (DATE '2024-12-31' - last_movement_date)::INT AS idle_days, coalesce(net, 0)::DECIMAL(28,2) AS balance
FROM bank_account LEFT JOIN activity USING (account_id) LEFT JOIN bank_customer USING (customer_id)
WHERE year(last_movement_date) IS DISTINCT FROM 2024
