SELECT ${key_of_parts} AS sk_customer_id, customer_id AS nk_customer_id,
    customer_first_name, customer_family_name, customer_gender, customer_country, ${audit_columns}
FROM (
    SELECT *, [customer_id::VARCHAR, customer_first_name, customer_family_name, customer_country] AS parts
    FROM (${current_customers})
)
