WITH earlier AS (WITH closing AS (SELECT DATE '2024-06-30'), ${sources_at_close} FROM (${current_customers}))
SELECT
    c.*,
    CASE
        WHEN e.customer_id IS NULL THEN 'inserted'
        WHEN c.loaded_on = e.loaded_on THEN 'untouched'
        WHEN c.customer_first_name IS DISTINCT FROM e.customer_first_name
            OR c.customer_family_name IS DISTINCT FROM e.customer_family_name
            OR c.customer_gender IS DISTINCT FROM e.customer_gender
            OR c.customer_country IS DISTINCT FROM e.customer_country
            OR c.birthdate IS DISTINCT FROM e.birthdate THEN 'changed'
        ELSE 'unchanged'
    END AS merge_action
FROM (${current_customers}) AS c
LEFT JOIN earlier AS e ON c.customer_id = e.customer_id
WHERE c.customer_id IS NOT NULL
