WITH shares AS (
    SELECT airport_src, airport_dst, airline_id, count(*) AS bookings,
        count(*) / sum(count(*)) OVER (PARTITION BY airport_src, airport_dst) AS "share"
    FROM (${current_flights})
    WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL AND airline_id IS NOT NULL
    GROUP BY airport_src, airport_dst, airline_id
)
SELECT a.*, (1 + count(*) FILTER (b.bookings > a.bookings))::INT AS share_rank,
    sum(b."share" * b."share") AS route_concentration
FROM shares AS a JOIN shares AS b USING (airport_src, airport_dst)
GROUP BY ALL
