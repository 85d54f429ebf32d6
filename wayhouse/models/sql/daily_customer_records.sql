SELECT DISTINCT ON (customer_id, loaded_on) *
FROM customers
WHERE customer_id IS NOT NULL
ORDER BY customer_first_name, customer_family_name, customer_gender, customer_country, birthdate
