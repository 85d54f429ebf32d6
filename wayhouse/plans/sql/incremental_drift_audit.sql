WITH first_run AS (
    WITH closing AS (SELECT DATE '2024-12-31'), ${sources_at_close}
    SELECT *, 1 AS run FROM (${current_stays})
),
rebuilt AS (SELECT *, 2 AS run FROM (${current_stays})),
second_run AS (
    FROM rebuilt WHERE check_in_date >= (SELECT coalesce(max(check_in_date) - 3, DATE '1900-01-01') FROM first_run)
),
kept AS (
    FROM (FROM first_run UNION ALL FROM second_run)
    QUALIFY row_number() OVER (PARTITION BY trip_id, check_in_date, check_out_date ORDER BY run DESC) = 1
)
SELECT
    coalesce(k.trip_id, r.trip_id) AS trip_id,
    coalesce(k.check_in_date, r.check_in_date) AS check_in_date,
    coalesce(k.check_out_date, r.check_out_date) AS check_out_date,
    CASE WHEN k.run IS NULL THEN 'missing' WHEN r.run IS NULL THEN 'leftover' ELSE 'stale' END AS status,
    k.price AS stored_price,
    r.price AS rebuilt_price
FROM kept AS k
FULL JOIN rebuilt AS r
    ON k.trip_id IS NOT DISTINCT FROM r.trip_id
    AND k.check_in_date IS NOT DISTINCT FROM r.check_in_date
    AND k.check_out_date IS NOT DISTINCT FROM r.check_out_date
WHERE k.run IS NULL OR r.run IS NULL
    OR k.price IS DISTINCT FROM r.price OR k.breakfast_included IS DISTINCT FROM r.breakfast_included
