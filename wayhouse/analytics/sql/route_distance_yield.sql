-- The distance is taken from the straight chord between two points on the unit sphere.
WITH places AS (
    SELECT airport_id, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS point
    FROM (${current_airports})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
routes AS (
    SELECT airport_src, airport_dst, 2 * 6371 * asin(least(list_distance(s.point, d.point) / 2, 1)) AS distance_km,
        count(*) AS bookings, sum(price)::DECIMAL(28, 2) AS revenue
    FROM (${current_flights})
    JOIN places AS s ON airport_src = s.airport_id
    JOIN places AS d ON airport_dst = d.airport_id
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT *, bookings * distance_km AS passenger_km, revenue / nullif(passenger_km, 0) AS yield_per_km FROM routes
