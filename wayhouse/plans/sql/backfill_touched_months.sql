WITH earlier AS (WITH closing AS (SELECT DATE '2024-12-31'), ${sources_at_close} FROM (${current_flights})),
entries AS (
    SELECT 'before' AS side, departure_date, price FROM earlier
    UNION ALL
    SELECT 'after', departure_date, price FROM (${current_flights})
    UNION ALL
    SELECT 'arrived', parsed_date, NULL FROM (${parsed_flights}) WHERE NOT malformed AND loaded_on > DATE '2024-12-31'
)
SELECT
    date_trunc('month', departure_date)::DATE AS departure_month,
    bool_or(side = 'arrived') AS rebuilt,
    count(*) FILTER (side = 'before') AS bookings_before,
    count(*) FILTER (side = 'after') AS bookings_after,
    coalesce(sum(price) FILTER (side = 'before'), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(price) FILTER (side = 'after'), 0)::DECIMAL(28, 2) AS revenue_after
FROM entries
GROUP BY ALL
