WITH first_run AS (
    WITH closing AS (SELECT DATE '2024-06-30'), ${sources_at_close}
    SELECT * REPLACE (TIMESTAMP '2024-07-01 03:00:00' AS created_at) FROM (${fct_flight_bookings})
),
second_run AS (
    WITH closing AS (SELECT DATE '2024-12-31'), ${sources_at_close}
    SELECT * REPLACE (TIMESTAMP '2025-01-01 03:00:00' AS created_at) FROM (${fct_flight_bookings})
    WHERE departure_date >= (SELECT coalesce(max(departure_date) - 3, DATE '1900-01-01') FROM first_run)
),
two_runs AS (FROM first_run UNION ALL FROM second_run),
third_run AS (
    SELECT * FROM (${fct_flight_bookings})
    WHERE departure_date >= (SELECT coalesce(max(departure_date) - 3, DATE '1900-01-01') FROM two_runs)
)
SELECT * REPLACE (created_at AS updated_at)
FROM (FROM two_runs UNION ALL FROM third_run)
QUALIFY row_number() OVER (PARTITION BY sk_flight_booking_id ORDER BY created_at DESC) = 1
