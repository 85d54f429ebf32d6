WITH visits AS (
    SELECT customer_id, city, count(*) OVER (PARTITION BY city) AS visitors
    FROM (${current_stays}) JOIN (${current_hotels}) USING (hotel_id)
    WHERE customer_id IS NOT NULL AND city IS NOT NULL
    GROUP BY customer_id, city
)
SELECT a.city AS city_a, b.city AS city_b, count(*) AS customers, count(*) / a.visitors AS confidence,
    count(*) / a.visitors / b.visitors * (SELECT count(DISTINCT customer_id) FROM visits) AS lift
FROM visits AS a JOIN visits AS b ON a.customer_id = b.customer_id AND a.city <> b.city
GROUP BY a.city, b.city, a.visitors, b.visitors
HAVING count(*) >= 3
