-- The rows of both booking tables, repeats and malformed ones included.
SELECT 'flight_bookings' AS source_table, trip_id, customer_id, parsed_date AS travel_date, price, malformed, loaded_on
FROM (${parsed_flights})
UNION ALL
SELECT 'hotel_bookings', trip_id, customer_id, parsed_in, price, malformed, loaded_on
FROM (${parsed_stays})
