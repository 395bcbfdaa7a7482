-- The stored fact in key order, with the business ids behind its keys.
SELECT row_number() OVER (ORDER BY fact_key) AS line_no, f.*, customer_id, currency_id, employee_id, account_id
FROM stored_fact_account f
LEFT JOIN stored_dim_customer USING (customer_key)
LEFT JOIN stored_dim_currency USING (currency_key)
LEFT JOIN stored_dim_employee USING (employee_key)
LEFT JOIN stored_dim_account USING (account_key)
