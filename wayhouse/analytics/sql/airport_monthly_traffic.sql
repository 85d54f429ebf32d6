WITH places AS (${current_airports}),
flights AS (
    SELECT airport_src, airport_dst, date_trunc('month', departure_date)::DATE AS traffic_month,
        s.country <> d.country AS abroad
    FROM (${current_flights})
    LEFT JOIN places AS s ON airport_src = s.airport_id
    LEFT JOIN places AS d ON airport_dst = d.airport_id
    WHERE departure_date IS NOT NULL
)
SELECT airport_id, traffic_month, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    count(DISTINCT airport_dst) FILTER (departs) AS destinations,
    count(*) FILTER (departs AND abroad) AS international_departures
FROM (
    SELECT airport_src AS airport_id, true AS departs, * FROM flights
    UNION ALL
    SELECT airport_dst, false, * FROM flights
)
WHERE airport_id IS NOT NULL
GROUP BY ALL
