WITH records AS (
    SELECT *, to_json([customer_first_name, customer_family_name, customer_gender, customer_country])::VARCHAR AS said
    FROM (${daily_customer_records})
),
changes AS (
    SELECT * FROM records QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY customer_id ORDER BY loaded_on)
)
SELECT
    customer_id, (row_number() OVER in_order)::INT AS version_no,
    customer_first_name, customer_family_name, customer_gender, customer_country,
    loaded_on AS valid_from, lead(loaded_on) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY loaded_on)
