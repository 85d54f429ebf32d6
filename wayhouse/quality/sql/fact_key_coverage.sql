WITH flights AS (${current_flights}),
stays AS (${current_stays}),
ids(model, column_name, price, has_id, found) AS (
    SELECT 'fct_flight_bookings', 'sk_customer_id', price,
        customer_id NOTNULL, customer_id IN (SELECT customer_id FROM customers)
    FROM flights
    UNION ALL
    SELECT 'fct_flight_bookings', 'sk_airline_id', price,
        airline_id NOTNULL, airline_id IN (SELECT airline_id FROM airlines)
    FROM flights
    UNION ALL
    SELECT 'fct_flight_bookings', 'sk_aircraft_id', price,
        aircraft_id NOTNULL, aircraft_id IN (SELECT aircraft_id FROM aircrafts)
    FROM flights
    UNION ALL
    SELECT 'fct_flight_bookings', 'sk_airport_src_id', price,
        airport_src NOTNULL, airport_src IN (SELECT airport_id FROM airports)
    FROM flights
    UNION ALL
    SELECT 'fct_flight_bookings', 'sk_airport_dst_id', price,
        airport_dst NOTNULL, airport_dst IN (SELECT airport_id FROM airports)
    FROM flights
    UNION ALL
    SELECT 'fct_hotel_bookings', 'sk_customer_id', price,
        customer_id NOTNULL, customer_id IN (SELECT customer_id FROM customers)
    FROM stays
    UNION ALL
    SELECT 'fct_hotel_bookings', 'sk_hotel_id', price,
        hotel_id NOTNULL, hotel_id IN (SELECT hotel_id FROM hotel)
    FROM stays
)
SELECT model, column_name, count(*) FILTER (found) AS keyed, count(*) FILTER (NOT has_id) AS without_id,
    count(*) FILTER (has_id AND found IS NOT TRUE) AS unknown_id,
    coalesce(sum(price) FILTER (found IS NOT TRUE), 0)::DECIMAL(28, 2) AS unkeyed_amount
FROM ids
GROUP BY ALL
