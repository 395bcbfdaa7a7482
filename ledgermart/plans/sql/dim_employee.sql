-- The employees with a known city whose values fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id, first_name, last_name,
    national_id_number, job_title, date_of_birth, marital_status, gender, hire_date,
    city_name, region, population, east_west
FROM bank_employee JOIN bank_city USING (city_id)
WHERE length(first_name) <= 100 AND length(last_name) <= 100
    AND (length(city_name) > 100 OR length(region) > 100 OR length(job_title) > 50
        OR length(national_id_number) > 15 OR length(marital_status) > 1
        OR length(gender) > 1 OR length(east_west) > 1) IS NOT TRUE
