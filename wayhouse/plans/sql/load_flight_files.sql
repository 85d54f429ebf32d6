SELECT
    file_id, line_no, cell['trip_id']::BIGINT AS trip_id, cell['flight_number'] AS flight_number,
    cell['seat_number'] AS seat_number, cell['departure_time'] AS departure_time,
    cell['departure_date'] AS departure_date, cell['flight_duration'] AS flight_duration,
    cell['travel_class'] AS travel_class, cell['price']::DECIMAL(18, 2) AS price,
    cell['customer_id']::BIGINT AS customer_id, cell['airline_id']::BIGINT AS airline_id,
    cell['aircraft_id'] AS aircraft_id, cell['airport_src']::BIGINT AS airport_src,
    cell['airport_dst']::BIGINT AS airport_dst, file_date AS loaded_on
FROM (${parsed_lines})
WHERE accepted AND source_table = 'flight_bookings'
