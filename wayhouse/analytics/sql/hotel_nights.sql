-- One row per stay and night.
SELECT *, check_out_date - check_in_date AS nights,
    unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY))::DATE AS night
FROM (${current_stays})
WHERE check_out_date > check_in_date
