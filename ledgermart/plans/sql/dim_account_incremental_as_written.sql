-- The stored account dimension after two merges under legacy rules.
WITH source AS (
    SELECT account_id, account_number, allowed_overdraft FROM bank_account
    WHERE (length(account_number) > 20) IS NOT TRUE
), after_0 AS (
    SELECT *, 0 AS added_in_run FROM stored_dim_account
), added_1 AS (
    SELECT 1 AS step, * FROM source ANTI JOIN after_0 USING (account_id)
    UNION ALL
    SELECT 2, s.* FROM source s JOIN after_0 d
        ON d.account_id = s.account_id AND d.allowed_overdraft <> s.allowed_overdraft
), after_1 AS (
    SELECT d.* REPLACE (if(d.account_number <> s.account_number, s.account_number, d.account_number) AS account_number)
    FROM after_0 d LEFT JOIN source s ON s.account_id = d.account_id
    UNION ALL
    SELECT (SELECT coalesce(max(account_key), 0) FROM after_0) + row_number() OVER (ORDER BY step, account_id),
        account_id, account_number, allowed_overdraft, 1
    FROM added_1
), added_2 AS (
    SELECT 1 AS step, * FROM source ANTI JOIN after_1 USING (account_id)
    UNION ALL
    SELECT 2, s.* FROM source s JOIN after_1 d
        ON d.account_id = s.account_id AND d.allowed_overdraft <> s.allowed_overdraft
), after_2 AS (
    SELECT d.* REPLACE (if(d.account_number <> s.account_number, s.account_number, d.account_number) AS account_number)
    FROM after_1 d LEFT JOIN source s ON s.account_id = d.account_id
    UNION ALL
    SELECT (SELECT coalesce(max(account_key), 0) FROM after_1) + row_number() OVER (ORDER BY step, account_id),
        account_id, account_number, allowed_overdraft, 2
    FROM added_2
)
SELECT account_key, account_id, (row_number() OVER (PARTITION BY account_id ORDER BY account_key))::INT AS version_no,
    account_number, allowed_overdraft, added_in_run
FROM after_2
