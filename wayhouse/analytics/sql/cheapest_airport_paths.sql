-- Paths grow by one route at a time for as long as that makes some of them cheaper.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT airport_src, airport_dst, min(price) AS direct_fare
    FROM (${current_flights})
    WHERE price > 0 AND airport_src <> airport_dst
    GROUP BY ALL
),
paths(airport_src, airport_dst, fare, legs) USING KEY (airport_src, airport_dst) AS (
    SELECT airport_src, airport_dst, direct_fare::DECIMAL(28, 2), 1 FROM routes
    UNION ALL
    SELECT p.airport_src, r.airport_dst, min(p.fare + r.direct_fare), min(p.legs) + 1
    FROM paths AS p
    JOIN routes AS r ON p.airport_dst = r.airport_src AND p.airport_src <> r.airport_dst
    LEFT JOIN recurring.paths AS held ON held.airport_src = p.airport_src AND held.airport_dst = r.airport_dst
    WHERE held.fare IS NULL OR p.fare + r.direct_fare < held.fare
    GROUP BY p.airport_src, r.airport_dst
)
SELECT * FROM paths LEFT JOIN routes USING (airport_src, airport_dst)
