-- Every flight row with its date and time parsed, and whether either of them is malformed.
SELECT
    *,
    CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND departure_date >= '0001'
        THEN try_cast(departure_date AS DATE) END AS parsed_date,
    CASE WHEN regexp_full_match(departure_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        THEN try_cast(departure_time AS TIME)::VARCHAR END AS parsed_time,
    (departure_date IS NOT NULL AND parsed_date IS NULL)
        OR (departure_time IS NOT NULL AND parsed_time IS NULL) AS malformed
FROM flight_bookings
