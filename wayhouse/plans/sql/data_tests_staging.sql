WITH declared(model, column_name, tests, value_list) AS (
    VALUES
        ('stg_flight_bookings', 'trip_id', ['not_null'], ''),
        ('stg_flight_bookings', 'price', ['not_null'], ''),
        ('stg_hotel_bookings', 'trip_id', ['not_null'], ''),
        ('stg_hotel_bookings', 'customer_id', ['not_null'], ''),
        ('stg_hotel_bookings', 'hotel_id', ['not_null'], ''),
        ('stg_hotel_bookings', 'price', ['not_null'], ''),
        ('stg_customers', 'customer_id', ['not_null', 'unique'], ''),
        ('stg_airports', 'airport_id', ['not_null', 'unique'], ''),
        ('stg_airlines', 'airline_id', ['not_null', 'unique'], ''),
        ('stg_aircrafts', 'aircraft_id', ['not_null', 'unique'], ''),
        ('stg_hotels', 'hotel_id', ['not_null', 'unique'], '')
),
cells(model, column_name, cell) AS (
    SELECT 'stg_flight_bookings', 'trip_id', trip_id::VARCHAR FROM flight_bookings
    UNION ALL SELECT 'stg_flight_bookings', 'price', price::VARCHAR FROM flight_bookings
    UNION ALL SELECT 'stg_hotel_bookings', 'trip_id', trip_id::VARCHAR FROM hotel_bookings
    UNION ALL SELECT 'stg_hotel_bookings', 'customer_id', customer_id::VARCHAR FROM hotel_bookings
    UNION ALL SELECT 'stg_hotel_bookings', 'hotel_id', hotel_id::VARCHAR FROM hotel_bookings
    UNION ALL SELECT 'stg_hotel_bookings', 'price', price::VARCHAR FROM hotel_bookings
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'stg_airports', 'airport_id', airport_id::VARCHAR FROM airports
    UNION ALL SELECT 'stg_airlines', 'airline_id', airline_id::VARCHAR FROM airlines
    UNION ALL SELECT 'stg_aircrafts', 'aircraft_id', aircraft_id FROM aircrafts
    UNION ALL SELECT 'stg_hotels', 'hotel_id', hotel_id::VARCHAR FROM hotel
),
allowed(value_list, permitted) AS (SELECT '', '' WHERE false)
${test_results}
