SELECT source_table, greatest(loaded_on - travel_date, 0)::INT AS delay_days, count(*) AS row_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS amount, max(arrived) AS arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY loaded_on - travel_date) AS arrived
    FROM (${landed_bookings})
    WHERE NOT malformed AND travel_date IS NOT NULL
)
GROUP BY ALL
