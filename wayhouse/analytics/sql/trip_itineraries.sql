SELECT
    trip_id, count(*)::INT AS legs, string_agg(airport_src || '>' || airport_dst, ',' ORDER BY leg) AS itinerary,
    min(departure_date) AS first_departure, max(departure_date) AS last_departure,
    CASE
        WHEN bool_or(airport_src <> came_to) THEN 'broken'
        WHEN count(*) > 1 AND arg_min(airport_src, leg) = arg_max(airport_dst, leg) THEN 'round_trip'
        ELSE 'one_way'
    END AS trip_type,
    sum(price)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, lag(airport_dst) OVER (PARTITION BY trip_id ORDER BY leg) AS came_to FROM (${ordered_legs}))
GROUP BY trip_id
