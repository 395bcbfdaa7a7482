-- The account versions that the extracts imply, with their validity dates.
WITH extracts AS (
    SELECT DISTINCT * FROM bank_account_extract WHERE (length(account_number) > 20) IS NOT TRUE
), starts AS (
    SELECT * FROM extracts
    WINDOW w AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY row_number() OVER w = 1 OR allowed_overdraft IS DISTINCT FROM lag(allowed_overdraft) OVER w
), latest AS (
    SELECT * FROM extracts QUALIFY extract_date = max(extract_date) OVER (PARTITION BY account_id)
), versions AS (
    SELECT s.account_id, (row_number() OVER w)::INT AS version_no, l.account_number, s.allowed_overdraft,
        s.extract_date AS valid_from, lead(s.extract_date) OVER w AS valid_to
    FROM starts s JOIN latest l ON l.account_id = s.account_id
    WINDOW w AS (PARTITION BY s.account_id ORDER BY s.extract_date)
)
SELECT row_number() OVER (ORDER BY valid_from, version_no > 1, account_id) AS account_key, *,
    valid_to IS NULL AS is_current
FROM versions
