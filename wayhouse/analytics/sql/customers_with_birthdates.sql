-- The current customers with the birthdate parsed.
SELECT
    *,
    CASE WHEN regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthdate >= '0001'
        THEN try_cast(birthdate AS DATE) END AS born
FROM (${current_customers})
WHERE customer_id IS NOT NULL
