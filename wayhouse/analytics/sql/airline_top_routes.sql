WITH routes AS (
    SELECT airline_id, year(departure_date)::INT AS year_actual, airport_src, airport_dst,
        count(*) AS bookings, sum(price)::DECIMAL(28, 2) AS revenue
    FROM (${current_flights})
    WHERE COLUMNS(['airline_id', 'departure_date', 'airport_src', 'airport_dst', 'price']) IS NOT NULL
    GROUP BY ALL
)
SELECT airline_id, year_actual, (row_number() OVER best_first)::INT AS route_rank,
    airline_name, airport_src, airport_dst, bookings, revenue
FROM routes LEFT JOIN (${current_airlines}) USING (airline_id)
WINDOW best_first AS (PARTITION BY airline_id, year_actual ORDER BY revenue DESC, airport_src, airport_dst)
QUALIFY route_rank <= 5
