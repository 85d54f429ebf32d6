-- Flights and stays in one list; the provider is the airline or the hotel.
SELECT 'flight' AS product, trip_id, customer_id, departure_date AS travel_date, price, airline_id AS provider
FROM (${current_flights})
UNION ALL
SELECT 'hotel', trip_id, customer_id, check_in_date, price, hotel_id
FROM (${current_stays})
