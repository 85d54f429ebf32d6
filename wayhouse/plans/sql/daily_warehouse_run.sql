-- The sources come first, as they are after CSV has turned empty text into null where a model could notice.
WITH aircrafts AS (
    SELECT nullif(COLUMNS(* EXCLUDE (seats, loaded_on)), ''), seats, loaded_on FROM main.aircrafts
),
airlines AS (
    SELECT airline_id, nullif(COLUMNS(* EXCLUDE (airline_id, loaded_on)), ''), loaded_on FROM main.airlines
),
airports AS (
    SELECT * REPLACE (nullif(airport_name, '') AS airport_name, nullif(city, '') AS city) FROM main.airports
),
customers AS (
    SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id, loaded_on)), ''), loaded_on FROM main.customers
),
flight_bookings AS (
    SELECT trip_id, price, customer_id, airline_id, airport_src, airport_dst, loaded_on,
        nullif(COLUMNS('flight_.*|seat_number|departure_.*|travel_class|aircraft_id'), '')
    FROM main.flight_bookings
),
hotel_bookings AS (
    SELECT * EXCLUDE (check_in_date, check_out_date), nullif(COLUMNS('check_.*'), '') FROM main.hotel_bookings
),
flight_fact AS (${fct_flight_bookings}),
hotel_fact AS (${fct_hotel_bookings}),
sizes(model, row_count) AS (
    SELECT 'stg_aircrafts', count(*) FROM aircrafts
    UNION ALL SELECT 'stg_airlines', count(*) FROM airlines
    UNION ALL SELECT 'stg_airports', count(*) FROM airports
    UNION ALL SELECT 'stg_customers', count(*) FROM customers
    UNION ALL SELECT 'stg_hotels', count(*) FROM hotel
    UNION ALL SELECT 'stg_flight_bookings', count(*) FROM flight_bookings
    UNION ALL SELECT 'stg_hotel_bookings', count(*) FROM hotel_bookings
    UNION ALL SELECT 'dim_aircrafts', count(*) FROM (${dim_aircrafts})
    UNION ALL SELECT 'dim_airlines', count(*) FROM (${dim_airlines})
    UNION ALL SELECT 'dim_airports', count(*) FROM (${dim_airports})
    UNION ALL SELECT 'dim_customers', count(*) FROM (${dim_customers})
    UNION ALL SELECT 'dim_hotels', count(*) FROM (${dim_hotels})
    UNION ALL SELECT 'dim_date', count(*) FROM (${dim_date})
    UNION ALL SELECT 'dim_time', count(*) FROM (${dim_time})
    UNION ALL SELECT 'fct_flight_bookings', count(*) FROM flight_fact
    UNION ALL SELECT 'fct_hotel_bookings', count(*) FROM hotel_fact
),
results AS (
    FROM (${data_tests_staging}) UNION ALL FROM (${data_tests_dimensions}) UNION ALL FROM (${fact_test_results})
)
SELECT model, if(starts_with(model, 'stg_'), 'staging', 'marts') AS schema_name, row_count,
    count(*)::INT AS tests, sum(failures)::BIGINT AS failures
FROM sizes JOIN results USING (model)
GROUP BY ALL
