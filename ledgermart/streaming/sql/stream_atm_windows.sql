-- ATM withdrawals, each counted in the four windows that contain it.
WITH windowed AS (
    SELECT location_id, currency_id, amount,
        posted_at::DATE + to_hours(hour(posted_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM bank_ledger
    JOIN bank_location USING (location_id)
    JOIN bank_location_type USING (location_type_id)
    LEFT JOIN bank_account USING (account_id)
    WHERE amount < 0 AND location_type_name = 'ATM'
)
SELECT location_id, currency_id, window_start,
    count(*) AS atm_outflow_count, sum(amount)::DECIMAL(28,2) AS atm_outflow_amount
FROM windowed GROUP BY ALL
