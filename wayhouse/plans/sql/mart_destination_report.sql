WITH flight_fact AS MATERIALIZED (${fct_flight_bookings}),
bookings AS (
    SELECT 'flight' AS product, city, date_id, sk_customer_id, price, sk_airport_src_id
    FROM flight_fact LEFT JOIN (${dim_airports}) ON sk_airport_dst_id = sk_airport_id
    UNION ALL BY NAME
    SELECT 'hotel' AS product, city, check_in_date_id AS date_id, sk_customer_id, price, duration_nights,
        nk_trip_id IN (SELECT nk_trip_id FROM flight_fact) AS in_package
    FROM (${fct_hotel_bookings}) LEFT JOIN (${dim_hotels}) USING (sk_hotel_id)
)
SELECT
    city, year_actual, month_actual,
    count(*) FILTER (product = 'flight') AS flights,
    count(DISTINCT sk_airport_src_id) AS origins,
    coalesce(sum(price) FILTER (product = 'flight'), 0)::DECIMAL(28, 2) AS flight_revenue,
    avg(price) FILTER (product = 'flight') AS avg_fare,
    count(*) FILTER (product = 'hotel') AS stays,
    coalesce(sum(duration_nights) FILTER (duration_nights > 0), 0)::BIGINT AS room_nights,
    coalesce(sum(price) FILTER (product = 'hotel'), 0)::DECIMAL(28, 2) AS hotel_revenue,
    count(*) FILTER (in_package) AS package_stays,
    count(DISTINCT sk_customer_id) AS visitors
FROM bookings LEFT JOIN (${dim_date}) USING (date_id)
GROUP BY city, year_actual, month_actual
