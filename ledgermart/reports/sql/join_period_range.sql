-- Flows per stretch of one overdraft limit, by a range join.
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM bank_account_extract)
    WINDOW w AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY row_number() OVER w = 1 OR allowed_overdraft IS DISTINCT FROM lag(allowed_overdraft) OVER w
), periods AS (
    SELECT account_id, extract_date AS valid_from,
        lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date) - 1 AS valid_through, allowed_overdraft
    FROM starts
)
SELECT p.*,
    count(*) FILTER (amount > 0) AS inflow_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    count(*) FILTER (amount < 0) AS outflow_count,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS outflow_amount
FROM periods p LEFT JOIN bank_ledger l
    ON l.account_id = p.account_id AND transaction_date BETWEEN valid_from AND coalesce(valid_through, DATE 'infinity')
GROUP BY ALL
