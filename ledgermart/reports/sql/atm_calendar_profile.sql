-- ATM withdrawals per currency, weekday and week of the month.
WITH withdrawals AS (
    SELECT currency_id, transaction_date AS d, location_id, amount,
        sum(amount) OVER (PARTITION BY currency_id, transaction_date) AS day_amount
    FROM bank_ledger
    JOIN bank_location USING (location_id)
    JOIN bank_location_type USING (location_type_id)
    JOIN bank_account USING (account_id)
    WHERE amount < 0 AND location_type_name = 'ATM' AND year(transaction_date) BETWEEN 2000 AND 2029
)
SELECT currency_id, (dayofweek(d) + 1)::TINYINT AS weekday,
    (strftime(d, '%U')::INT - strftime(date_trunc('month', d), '%U')::INT + 1)::TINYINT AS week_of_month,
    count(*) AS atm_outflow_count, sum(amount)::DECIMAL(28,2) AS atm_outflow_amount,
    count(DISTINCT d) AS day_count, count(DISTINCT location_id) AS location_count,
    min(day_amount)::DECIMAL(28,2) AS peak_day_amount
FROM withdrawals GROUP BY ALL
