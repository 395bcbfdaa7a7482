-- The stored account dimension after one merge of today's accounts.
WITH source AS (
    SELECT * FROM bank_account WHERE (length(account_number) > 20) IS NOT TRUE
), newest AS (
    SELECT * FROM stored_dim_account QUALIFY account_key = max(account_key) OVER (PARTITION BY account_id)
), added AS (
    SELECT s.account_id, s.account_number, s.allowed_overdraft,
        if(n.account_id IS NULL, 'new_member', 'new_version') AS row_status
    FROM source s LEFT JOIN newest n ON n.account_id = s.account_id
    WHERE n.account_id IS NULL OR n.allowed_overdraft IS DISTINCT FROM s.allowed_overdraft
), merged AS (
    SELECT d.account_key, d.account_id,
        if(s.account_id IS NULL, d.account_number, s.account_number) AS account_number, d.allowed_overdraft,
        if(s.account_id IS NOT NULL AND s.account_number IS DISTINCT FROM d.account_number,
            'renumbered', 'kept') AS row_status
    FROM stored_dim_account d LEFT JOIN source s ON s.account_id = d.account_id
    UNION ALL
    SELECT (SELECT coalesce(max(account_key), 0) FROM stored_dim_account)
        + row_number() OVER (ORDER BY row_status, account_id), *
    FROM added
)
SELECT account_key, account_id, (row_number() OVER (PARTITION BY account_id ORDER BY account_key))::INT AS version_no,
    account_number, allowed_overdraft, row_status
FROM merged
