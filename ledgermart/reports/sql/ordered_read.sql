-- The stored account dimension numbered in key order.
SELECT row_number() OVER (ORDER BY account_key) AS line_no, * FROM stored_dim_account
