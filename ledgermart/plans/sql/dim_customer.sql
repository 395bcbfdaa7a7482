-- The customers with a known city whose values fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, first_name, last_name, gender,
    national_id_number, date_of_birth, NULL::VARCHAR AS region_name, phone_number, is_active,
    city_name, region, population, east_west
FROM bank_customer JOIN bank_city USING (city_id)
WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND is_active IS NOT NULL
    AND (length(city_name) > 100 OR length(region) > 100 OR length(phone_number) > 20
        OR length(national_id_number) > 15 OR length(gender) > 1 OR length(east_west) > 1) IS NOT TRUE
