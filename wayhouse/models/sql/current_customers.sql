SELECT DISTINCT ON (customer_id) *
FROM customers
ORDER BY loaded_on DESC, customer_first_name, customer_family_name, customer_gender, customer_country, birthdate
