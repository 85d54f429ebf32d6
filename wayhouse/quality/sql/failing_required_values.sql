SELECT * FROM (
    SELECT 'flight_bookings' AS source_table, trip_id, customer_id, departure_date AS travel_date, loaded_on,
        concat_ws(',', if(trip_id IS NULL, 'trip_id', NULL), if(price IS NULL, 'price', NULL)) AS missing_columns
    FROM flight_bookings
    UNION ALL
    SELECT 'hotel_bookings', trip_id, customer_id, check_in_date, loaded_on,
        concat_ws(
            ',',
            if(trip_id IS NULL, 'trip_id', NULL),
            if(customer_id IS NULL, 'customer_id', NULL),
            if(hotel_id IS NULL, 'hotel_id', NULL),
            if(price IS NULL, 'price', NULL)
        )
    FROM hotel_bookings
)
WHERE missing_columns <> ''
