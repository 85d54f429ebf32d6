WITH entries AS (
    SELECT customer_id, 'record' AS kind, NULL AS hotel_id FROM customers
    UNION ALL SELECT customer_id, 'flight', NULL FROM flight_bookings
    UNION ALL SELECT customer_id, 'stay', hotel_id FROM hotel_bookings
)
SELECT
    customer_id,
    count(*) FILTER (kind = 'record') AS customer_rows,
    count(*) FILTER (kind = 'flight') AS flight_rows,
    count(*) FILTER (kind = 'stay') AS hotel_booking_rows,
    count(DISTINCT hotel_id) FILTER (hotel_id IN (SELECT hotel_id FROM hotel)) AS known_hotels
FROM entries
WHERE starts_with(md5(customer_id::VARCHAR), '0')
GROUP BY customer_id
