-- Each stored fact under the first version, from its own on, that the next one does not repeat.
WITH survivors AS (
    SELECT * FROM stored_dim_account
    WINDOW w AS (PARTITION BY account_id ORDER BY account_key)
    QUALIFY lead(account_key) OVER w IS NULL OR allowed_overdraft IS DISTINCT FROM lead(allowed_overdraft) OVER w
), moves AS (
    SELECT d.account_key, d.account_id, d.allowed_overdraft, min(s.account_key) AS kept_key
    FROM stored_dim_account d JOIN survivors s ON s.account_id = d.account_id AND s.account_key >= d.account_key
    GROUP BY ALL
)
SELECT f.* REPLACE (coalesce(kept_key, f.account_key) AS account_key), account_id, allowed_overdraft,
    CASE WHEN kept_key IS NULL THEN 'unknown' WHEN kept_key = f.account_key THEN 'kept' ELSE 'moved' END AS row_status
FROM stored_fact_account f LEFT JOIN moves m ON m.account_key = f.account_key
