WITH flights AS (SELECT * FROM (${current_flights}) WHERE price IS NOT NULL),
markets AS (
    SELECT airport_src, airport_dst, travel_class,
        list(price ORDER BY price)[ceil(count(*) / 4)::INT] AS q1,
        list(price ORDER BY price)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM flights
    GROUP BY airport_src, airport_dst, travel_class
    HAVING count(*) >= 8
)
SELECT trip_id, departure_date, departure_time, airport_src, airport_dst, travel_class, price, q1, q3,
    if(price < q1, 'low', 'high') AS side
FROM flights JOIN markets USING (airport_src, airport_dst, travel_class)
WHERE price < q1 - 3 * (q3 - q1) OR price > q3 + 3 * (q3 - q1)
