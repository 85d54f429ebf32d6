-- Every hotel booking row with its dates parsed, and whether either of them is malformed.
SELECT
    *,
    CASE WHEN regexp_full_match(check_in_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND check_in_date >= '0001'
        THEN try_cast(check_in_date AS DATE) END AS parsed_in,
    CASE WHEN regexp_full_match(check_out_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND check_out_date >= '0001'
        THEN try_cast(check_out_date AS DATE) END AS parsed_out,
    (check_in_date IS NOT NULL AND parsed_in IS NULL)
        OR (check_out_date IS NOT NULL AND parsed_out IS NULL) AS malformed
FROM hotel_bookings
