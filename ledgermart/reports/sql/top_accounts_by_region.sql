-- The three largest ATM withdrawers per year, region and currency.
WITH totals AS (
    SELECT year(transaction_date)::INT AS year, region, currency_id, account_id,
        count(*) AS atm_outflow_count, sum(amount)::DECIMAL(28,2) AS atm_outflow_amount
    FROM bank_ledger
    JOIN bank_location USING (location_id)
    JOIN bank_location_type USING (location_type_id)
    JOIN bank_account USING (account_id)
    JOIN bank_customer USING (customer_id)
    JOIN bank_city USING (city_id)
    WHERE amount < 0 AND location_type_name = 'ATM' AND year(transaction_date) BETWEEN 2000 AND 2029
    GROUP BY ALL
)
SELECT year, region, currency_id, account_id,
    (rank() OVER (PARTITION BY year, region, currency_id ORDER BY atm_outflow_amount))::INT AS rank_no,
    atm_outflow_count, atm_outflow_amount
FROM totals
QUALIFY rank_no <= 3
