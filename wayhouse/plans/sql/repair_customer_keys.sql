WITH past_keys AS (
    SELECT customer_id, loaded_on, ${key_of_parts} AS old_key
    FROM (
        SELECT *, [customer_id::VARCHAR, customer_first_name, customer_family_name, customer_country] AS parts
        FROM (${daily_customer_records})
    )
),
as_loaded AS (
    SELECT trip_id, departure_date, departure_time, f.customer_id, old_key
    FROM (${current_flights}) AS f
    LEFT JOIN past_keys AS k ON f.customer_id = k.customer_id AND k.loaded_on <= f.loaded_on
    QUALIFY row_number() OVER (PARTITION BY trip_id, departure_date, departure_time ORDER BY k.loaded_on DESC) = 1
)
SELECT as_loaded.*, sk_customer_id AS new_key, if(old_key IS NULL, 'late', 'rotated') AS reason
FROM as_loaded JOIN (${dim_customers}) ON customer_id = nk_customer_id
WHERE old_key IS DISTINCT FROM sk_customer_id
