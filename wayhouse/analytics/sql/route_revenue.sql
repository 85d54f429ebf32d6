WITH places AS (${current_airports})
SELECT
    airport_src, airport_dst, s.city AS src_city, d.city AS dst_city, count(*) AS bookings,
    count(DISTINCT customer_id) AS travellers, sum(price)::DECIMAL(28, 2) AS revenue, avg(price) AS avg_price
FROM (${current_flights})
LEFT JOIN places AS s ON airport_src = s.airport_id
LEFT JOIN places AS d ON airport_dst = d.airport_id
GROUP BY ALL
