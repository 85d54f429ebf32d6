WITH bookings AS (SELECT * FROM (${landed_bookings}) WHERE NOT malformed),
marked AS (
    SELECT
        *,
        max(travel_date) OVER (
            PARTITION BY source_table ORDER BY loaded_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS mark,
        mark IS NOT NULL AND (travel_date IS NULL OR travel_date < mark - 3) AS missed
    FROM bookings
)
SELECT
    source_table, loaded_on, mark - 3 AS lookback_from, count(*) AS row_count, count(*) FILTER (missed) AS missed_rows,
    coalesce(sum(price) FILTER (missed), 0)::DECIMAL(28, 2) AS missed_amount,
    if(mark < min(travel_date), 0, mark - min(travel_date))::INT AS needed_days
FROM marked
GROUP BY source_table, loaded_on, mark
