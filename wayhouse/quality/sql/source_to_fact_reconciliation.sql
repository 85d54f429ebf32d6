WITH entries AS (
    SELECT source_table, loaded_on, price, malformed, false AS kept FROM (${landed_bookings})
    UNION ALL SELECT 'flight_bookings', loaded_on, price, false, true FROM (${current_flights})
    UNION ALL SELECT 'hotel_bookings', loaded_on, price, false, true FROM (${current_stays})
)
SELECT
    source_table,
    date_trunc('month', loaded_on)::DATE AS load_month,
    count(*) FILTER (NOT kept) AS raw_rows,
    count(*) FILTER (malformed) AS malformed_rows,
    count(*) FILTER (NOT kept AND NOT malformed) - count(*) FILTER (kept) AS superseded_rows,
    count(*) FILTER (kept) AS kept_rows,
    coalesce(sum(price) FILTER (NOT kept), 0)::DECIMAL(28, 2) AS raw_amount,
    coalesce(sum(price) FILTER (kept), 0)::DECIMAL(28, 2) AS kept_amount
FROM entries
GROUP BY ALL
