WITH first_flights AS (
    SELECT * FROM (${current_flights})
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY departure_date, departure_time) = 1
),
stayed AS (SELECT trip_id, count(*) AS stays, sum(price) AS paid FROM (${current_stays}) GROUP BY ALL)
SELECT airport_dst, travel_class, count(*) AS trips, count(stays) AS bundled_trips,
    count(stays) / count(*) AS attach_rate, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS hotel_revenue
FROM first_flights LEFT JOIN stayed USING (trip_id)
GROUP BY ALL
