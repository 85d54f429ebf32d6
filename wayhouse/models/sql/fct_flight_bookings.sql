WITH airport_keys AS (${dim_airports})
SELECT
    ${key_of_parts} AS sk_flight_booking_id, sk_customer_id, sk_airline_id, sk_aircraft_id,
    origin.sk_airport_id AS sk_airport_src_id, destination.sk_airport_id AS sk_airport_dst_id,
    date_id, time_id, trip_id AS nk_trip_id, flight_number, seat_number, departure_time, departure_date,
    flight_duration, travel_class, price, ${audit_columns},
    week_of_year, quarter_actual, year_actual, weekend_indr, month_name_abbreviated
FROM (
    SELECT *, [trip_id::VARCHAR, departure_date::VARCHAR, departure_time, flight_number] AS parts
    FROM (${current_flights})
)
LEFT JOIN (${dim_customers}) ON customer_id = nk_customer_id
LEFT JOIN (${dim_airlines}) ON airline_id = nk_airline_id
LEFT JOIN (${dim_aircrafts}) ON aircraft_id = nk_aircraft_id
LEFT JOIN airport_keys AS origin ON airport_src = origin.nk_airport_id
LEFT JOIN airport_keys AS destination ON airport_dst = destination.nk_airport_id
LEFT JOIN (${dim_date}) ON departure_date = date_actual
LEFT JOIN (${dim_time}) ON departure_time = time_actual
