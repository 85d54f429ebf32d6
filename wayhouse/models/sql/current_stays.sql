-- The latest well-formed row per trip and check-in.
SELECT * EXCLUDE (parsed_in, parsed_out, malformed) REPLACE (parsed_in AS check_in_date, parsed_out AS check_out_date)
FROM (${parsed_stays})
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trip_id, parsed_in
    ORDER BY loaded_on DESC, customer_id, hotel_id, parsed_out, price, breakfast_included
) = 1
