WITH loads(source_table, loaded_on, n, different) AS (
    SELECT 'flight_bookings', loaded_on, count(*), count(DISTINCT b) FROM flight_bookings AS b GROUP BY loaded_on
    UNION ALL
    SELECT 'hotel_bookings', loaded_on, count(*), count(DISTINCT b) FROM hotel_bookings AS b GROUP BY loaded_on
),
calendar AS (
    SELECT source_table, unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY))::DATE AS loaded_on
    FROM loads
    GROUP BY source_table
)
SELECT
    source_table, loaded_on, coalesce(n, 0) AS row_count, coalesce(n - different, 0) AS copied_rows,
    median(coalesce(n, 0)) OVER (
        PARTITION BY source_table ORDER BY loaded_on ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE WHEN n IS NULL THEN 'missing' WHEN baseline > 0 AND n > 1.5 * baseline THEN 'spike' ELSE 'ok' END AS status
FROM calendar LEFT JOIN loads USING (source_table, loaded_on)
