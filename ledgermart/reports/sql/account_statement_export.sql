-- The yearly statements, without the trip through CSV.
WITH years AS (
    SELECT DISTINCT account_id, year(transaction_date)::INT AS statement_year
    FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
), postings AS (
    SELECT account_id, amount, year(transaction_date) AS dated FROM bank_ledger
)
SELECT account_id, statement_year, account_number, first_name, last_name,
    coalesce(sum(amount) FILTER (dated < statement_year), 0)::DECIMAL(28,2) AS opening_balance,
    coalesce(sum(amount) FILTER (dated = statement_year AND amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
    coalesce(sum(amount) FILTER (dated = statement_year AND amount < 0), 0)::DECIMAL(28,2) AS outflow_amount,
    coalesce(sum(amount) FILTER (dated <= statement_year), 0)::DECIMAL(28,2) AS closing_balance
FROM years
JOIN postings USING (account_id)
JOIN bank_account USING (account_id)
LEFT JOIN bank_customer USING (customer_id)
GROUP BY account_id, statement_year, account_number, first_name, last_name
