-- Each stored version with the run of equal limits that it belongs to, and the run's highest key.
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR allowed_overdraft IS DISTINCT FROM lag(allowed_overdraft) OVER w AS starts
    FROM stored_dim_account
    WINDOW w AS (PARTITION BY account_id ORDER BY account_key)
), runs AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY account_id ORDER BY account_key))::INT AS version_no FROM marked
)
SELECT account_key, account_id, allowed_overdraft, version_no,
    max(account_key) OVER run AS kept_key, account_key = max(account_key) OVER run AS is_kept
FROM runs
WINDOW run AS (PARTITION BY account_id, version_no)
