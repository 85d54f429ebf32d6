WITH legs AS (SELECT *, departure_date + departure_time::TIME AS leaves FROM (${ordered_legs})),
transfers AS (
    SELECT b.airport_src AS airport_id,
        date_diff('second', a.leaves, b.leaves) / 60 - try_cast(a.flight_duration AS INT) AS layover
    FROM legs AS a JOIN legs AS b ON a.trip_id = b.trip_id AND a.leg + 1 = b.leg
    WHERE b.airport_src = a.airport_dst AND b.airport_dst <> a.airport_src
        AND regexp_full_match(a.flight_duration, '[0-9]{1,4}')
)
SELECT airport_id, count(*) AS connections, count(*) FILTER (layover < 0) AS impossible,
    count(*) FILTER (layover >= 0 AND layover < 45) AS tight, avg(layover) AS avg_layover_minutes
FROM transfers
WHERE layover <= 1440
GROUP BY ALL
