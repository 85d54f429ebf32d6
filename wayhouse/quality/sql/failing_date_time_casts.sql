WITH flights AS (${parsed_flights}),
stays AS (${parsed_stays}),
unparsed(source_table, column_name, bad_value, loaded_on) AS (
    SELECT 'flight_bookings', 'departure_date', departure_date, loaded_on FROM flights WHERE parsed_date IS NULL
    UNION ALL
    SELECT 'flight_bookings', 'departure_time', departure_time, loaded_on FROM flights WHERE parsed_time IS NULL
    UNION ALL
    SELECT 'hotel_bookings', 'check_in_date', check_in_date, loaded_on FROM stays WHERE parsed_in IS NULL
    UNION ALL
    SELECT 'hotel_bookings', 'check_out_date', check_out_date, loaded_on FROM stays WHERE parsed_out IS NULL
)
SELECT source_table, column_name, bad_value, count(*) AS row_count, min(loaded_on) AS first_loaded_on
FROM unparsed
WHERE bad_value IS NOT NULL
GROUP BY ALL
