-- The currencies whose texts fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY currency_id) AS currency_key, currency_id, code, name, short_name, country_name
FROM bank_currency
WHERE (length(code) > 5 OR length(name) > 100 OR length(short_name) > 20 OR length(country_name) > 100) IS NOT TRUE
