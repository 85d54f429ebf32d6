WITH flown AS (
    SELECT trip_id, count(*) AS flights, min(departure_date) AS first_departure,
        sum(coalesce(price, 0))::DECIMAL(28, 2) AS flight_revenue
    FROM (${current_flights})
    GROUP BY ALL
),
stayed AS (
    SELECT trip_id, count(*) AS stays, sum(coalesce(price, 0))::DECIMAL(28, 2) AS hotel_revenue,
        sum(if(check_out_date > check_in_date, check_out_date - check_in_date, 0))::BIGINT AS nights
    FROM (${current_stays})
    GROUP BY ALL
)
SELECT trip_id, flights, stays, first_departure, nights, flight_revenue, hotel_revenue,
    (flight_revenue + hotel_revenue)::DECIMAL(38, 2) AS package_revenue
FROM flown JOIN stayed USING (trip_id)
