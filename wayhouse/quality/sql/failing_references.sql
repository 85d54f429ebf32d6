WITH used(source_table, column_name, master, id, loaded_on) AS (
    SELECT 'flight_bookings', 'customer_id', 'customers', customer_id::VARCHAR, loaded_on FROM flight_bookings
    UNION ALL SELECT 'flight_bookings', 'airline_id', 'airlines', airline_id::VARCHAR, loaded_on FROM flight_bookings
    UNION ALL SELECT 'flight_bookings', 'aircraft_id', 'aircrafts', aircraft_id, loaded_on FROM flight_bookings
    UNION ALL SELECT 'flight_bookings', 'airport_src', 'airports', airport_src::VARCHAR, loaded_on FROM flight_bookings
    UNION ALL SELECT 'flight_bookings', 'airport_dst', 'airports', airport_dst::VARCHAR, loaded_on FROM flight_bookings
    UNION ALL SELECT 'hotel_bookings', 'customer_id', 'customers', customer_id::VARCHAR, loaded_on FROM hotel_bookings
    UNION ALL SELECT 'hotel_bookings', 'hotel_id', 'hotel', hotel_id::VARCHAR, loaded_on FROM hotel_bookings
),
known(master, id) AS (
    SELECT 'customers', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'airlines', airline_id::VARCHAR FROM airlines
    UNION ALL SELECT 'aircrafts', aircraft_id FROM aircrafts
    UNION ALL SELECT 'airports', airport_id::VARCHAR FROM airports
    UNION ALL SELECT 'hotel', hotel_id::VARCHAR FROM hotel
)
SELECT source_table, column_name, id AS missing_id, count(*) AS row_count, min(loaded_on) AS first_loaded_on
FROM used ANTI JOIN known USING (master, id)
WHERE id IS NOT NULL
GROUP BY ALL
