-- Identity groups by transitive closure over shared national ids and phone numbers.
WITH RECURSIVE marks AS (
    SELECT customer_id, 'id' AS kind, regexp_replace(national_id_number, '[^0-9]', '', 'g') AS digits FROM bank_customer
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM bank_customer
), links AS (
    SELECT x.customer_id AS here, y.customer_id AS there
    FROM marks x JOIN marks y USING (kind, digits) WHERE trim(digits, '0') <> ''
), reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM bank_customer
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other_id
)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS group_size FROM reached GROUP BY customer_id
