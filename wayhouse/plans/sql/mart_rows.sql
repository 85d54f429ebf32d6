-- Every row of the five master dimensions and both facts, with all its values as one text.
SELECT 'fct_flight_bookings' AS table_name, sk_flight_booking_id AS row_key, sk_flight_booking_id AS own_key,
    mart::VARCHAR AS content, price
FROM (${fct_flight_bookings}) AS mart
UNION ALL
SELECT 'fct_hotel_bookings', sk_hotel_booking_id, sk_hotel_booking_id, mart::VARCHAR, price
FROM (${fct_hotel_bookings}) AS mart
UNION ALL
SELECT 'dim_customers', nk_customer_id::VARCHAR, sk_customer_id, mart::VARCHAR, NULL FROM (${dim_customers}) AS mart
UNION ALL
SELECT 'dim_airlines', nk_airline_id::VARCHAR, sk_airline_id, mart::VARCHAR, NULL FROM (${dim_airlines}) AS mart
UNION ALL
SELECT 'dim_aircrafts', nk_aircraft_id, sk_aircraft_id, mart::VARCHAR, NULL FROM (${dim_aircrafts}) AS mart
UNION ALL
SELECT 'dim_airports', nk_airport_id::VARCHAR, sk_airport_id, mart::VARCHAR, NULL FROM (${dim_airports}) AS mart
UNION ALL
SELECT 'dim_hotels', nk_hotel_id::VARCHAR, sk_hotel_id, mart::VARCHAR, NULL FROM (${dim_hotels}) AS mart
