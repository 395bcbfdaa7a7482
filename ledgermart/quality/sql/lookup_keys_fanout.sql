-- Account-months joined to every stored version of their account, counted per month.
WITH matches AS (
    SELECT date_key, count(account_key) AS versions
    FROM (
        SELECT DISTINCT account_id, last_day(transaction_date) AS date_key
        FROM bank_ledger WHERE year(transaction_date) BETWEEN 2000 AND 2029
    ) LEFT JOIN stored_dim_account USING (account_id)
    GROUP BY account_id, date_key
)
SELECT date_key, count(*) AS account_count, count(*) FILTER (versions = 0) AS missing_count,
    count(*) FILTER (versions > 1) AS multiplied_count, sum(versions)::BIGINT AS matched_rows,
    max(versions) AS most_versions
FROM matches GROUP BY date_key
