-- The outflows of 2023 at ATMs and branches.
SELECT account_id, transaction_date, amount, location_id, location_type_name AS channel
FROM bank_ledger JOIN bank_location USING (location_id) JOIN bank_location_type USING (location_type_id)
WHERE amount < 0 AND year(transaction_date) = 2023 AND location_type_name IN ('ATM', 'Branch')
