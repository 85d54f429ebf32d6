-- The latest well-formed row per trip, date and time.
SELECT * EXCLUDE (parsed_date, parsed_time, malformed)
    REPLACE (parsed_date AS departure_date, parsed_time AS departure_time)
FROM (${parsed_flights})
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trip_id, parsed_date, parsed_time
    ORDER BY loaded_on DESC, flight_number, seat_number, flight_duration, travel_class, price,
        customer_id, airline_id, aircraft_id, airport_src, airport_dst
) = 1
