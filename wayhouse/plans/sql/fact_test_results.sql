-- The results of the fact tests on "flight_fact" and "hotel_fact".
WITH declared(model, column_name, tests, value_list) AS (
    VALUES
        ('fct_flight_bookings', 'sk_flight_booking_id', ['not_null', 'unique'], ''),
        ('fct_flight_bookings', 'sk_customer_id', ['not_null', 'relationships'], 'customers'),
        ('fct_flight_bookings', 'sk_airline_id', ['not_null', 'relationships'], 'airlines'),
        ('fct_flight_bookings', 'sk_airport_src_id', ['not_null', 'relationships'], 'airports'),
        ('fct_flight_bookings', 'sk_airport_dst_id', ['not_null', 'relationships'], 'airports'),
        ('fct_flight_bookings', 'date_id', ['not_null', 'relationships'], 'days'),
        ('fct_flight_bookings', 'sk_aircraft_id', ['relationships'], 'aircrafts'),
        ('fct_flight_bookings', 'time_id', ['relationships'], 'minutes'),
        ('fct_flight_bookings', 'price', ['not_null'], ''),
        ('fct_hotel_bookings', 'sk_hotel_booking_id', ['not_null', 'unique'], ''),
        ('fct_hotel_bookings', 'sk_customer_id', ['not_null', 'relationships'], 'customers'),
        ('fct_hotel_bookings', 'sk_hotel_id', ['not_null', 'relationships'], 'hotels'),
        ('fct_hotel_bookings', 'check_in_date_id', ['not_null', 'relationships'], 'days'),
        ('fct_hotel_bookings', 'check_out_date_id', ['relationships'], 'days'),
        ('fct_hotel_bookings', 'duration_nights', ['not_null'], ''),
        ('fct_hotel_bookings', 'price', ['not_null'], '')
),
cells AS (
    SELECT 'fct_flight_bookings' AS model, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_fact) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_hotel_bookings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel_fact) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
allowed(value_list, permitted) AS (
    SELECT 'customers', sk_customer_id FROM (${dim_customers})
    UNION ALL SELECT 'airlines', sk_airline_id FROM (${dim_airlines})
    UNION ALL SELECT 'aircrafts', sk_aircraft_id FROM (${dim_aircrafts})
    UNION ALL SELECT 'airports', sk_airport_id FROM (${dim_airports})
    UNION ALL SELECT 'hotels', sk_hotel_id FROM (${dim_hotels})
    UNION ALL SELECT 'days', date_id::VARCHAR FROM (${dim_date})
    UNION ALL SELECT 'minutes', time_id::VARCHAR FROM (${dim_time})
)
${test_results}
