-- Groups of same-day postings with equal amount, employee and channel.
WITH
postings AS (
    SELECT l.*, t.location_type_name AS channel
    FROM bank_ledger l
    LEFT JOIN bank_location USING (location_id)
    LEFT JOIN bank_location_type t USING (location_type_id)
)
SELECT account_id, transaction_date, employee_id, amount, channel, count(*) AS row_count,
    count(DISTINCT (location_id, posted_at)) AS distinct_count,
    (sum(amount) - amount)::DECIMAL(28,2) AS extra_amount
FROM postings
GROUP BY account_id, transaction_date, employee_id, amount, channel
HAVING count(*) > 1
