-- Each account's latest values and its number of versions, from all extracts at once.
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR allowed_overdraft IS DISTINCT FROM lag(allowed_overdraft) OVER w AS starts
    FROM (SELECT DISTINCT * FROM bank_account_extract WHERE (length(account_number) > 20) IS NOT TRUE)
    WINDOW w AS (PARTITION BY account_id ORDER BY extract_date)
)
SELECT account_id,
    last(account_number ORDER BY extract_date) AS account_number,
    last(allowed_overdraft ORDER BY extract_date) AS allowed_overdraft,
    count(*) FILTER (starts) AS version_count, min(extract_date) AS first_seen, max(extract_date) AS last_seen,
    max(extract_date) FILTER (starts) AS limit_since
FROM marked GROUP BY account_id
