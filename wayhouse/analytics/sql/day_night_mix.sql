SELECT *, bookings / sum(bookings) OVER (PARTITION BY airport_src) AS booking_share
FROM (
    SELECT airport_src, isodow(departure_date) >= 6 AS weekend_indr,
        CASE hour(departure_time::TIME) BETWEEN 6 AND 17 WHEN true THEN 'Day' WHEN false THEN 'Night' END AS day_night,
        count(*) AS bookings, sum(price)::DECIMAL(28, 2) AS revenue
    FROM (${current_flights})
    GROUP BY ALL
)
